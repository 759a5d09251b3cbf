"""Reads stored members of ZIP archives in place, ZIP64 included, from any source of byte ranges."""

from __future__ import annotations

import struct
from collections.abc import Callable
from dataclasses import dataclass

ReadRange = Callable[[int, int], bytes]
"""``read(offset, length)`` returns those bytes of the archive."""

END = struct.Struct("<4s4H2IH")
END64_LOCATOR = struct.Struct("<4sIQI")
END64 = struct.Struct("<4sQ2H2I4Q")
ENTRY = struct.Struct("<4s6H3I5H2I")
LOCAL = struct.Struct("<4s5H3I2H")
LARGEST_COMMENT = 65_535
ZIP64_FIELD = 1


class BadArchive(ValueError):
    """The bytes are not a ZIP archive that can be read in place."""


@dataclass(frozen=True)
class Member:
    """A member's place in the archive; ``stored`` members can be read in place."""

    name: str
    stored: bool
    size: int
    header_offset: int


class ZipRanges:
    """The directory of one archive and range reads inside its stored members."""

    def __init__(self, read: ReadRange, size: int):
        self.read = read
        self.members = {m.name: m for m in self._directory(size)}

    @classmethod
    def of_bytes(cls, data: bytes | memoryview) -> ZipRanges:
        view = memoryview(data)
        return cls(lambda offset, length: bytes(view[offset : offset + length]), len(view))

    def _directory(self, size: int) -> list[Member]:
        tail_start = max(0, size - END.size - LARGEST_COMMENT)
        tail = self.read(tail_start, size - tail_start)
        at = tail.rfind(b"PK\x05\x06")
        if at < 0 or len(tail) - at < END.size:
            raise BadArchive("no end of central directory")
        *_, entries, length, offset, _ = END.unpack_from(tail, at)
        end = tail_start + at
        if end >= END64_LOCATOR.size:
            magic, _, end64, _ = END64_LOCATOR.unpack(self.read(end - END64_LOCATOR.size, END64_LOCATOR.size))
            if magic == b"PK\x06\x07":
                found = END64.unpack(self.read(end64, END64.size))
                if found[0] != b"PK\x06\x06":
                    raise BadArchive("no ZIP64 end of central directory")
                entries, length, offset = found[7:]
        directory, at, members = self.read(offset, length), 0, []
        for _ in range(entries):
            if directory[at : at + 4] != b"PK\x01\x02":
                raise BadArchive("central directory ends early")
            fields = ENTRY.unpack_from(directory, at)
            flags, method, packed, plain = fields[3], fields[4], fields[8], fields[9]
            name_size, extra_size, comment_size, header = fields[10], fields[11], fields[12], fields[16]
            name_at = at + ENTRY.size
            name = directory[name_at : name_at + name_size].decode("utf-8" if flags & 0x800 else "cp437")
            extra = directory[name_at + name_size : name_at + name_size + extra_size]
            plain, packed, header = _wide_values(extra, [plain, packed, header])
            members.append(Member(name, method == 0 and not flags & 1, plain, header))
            at = name_at + name_size + extra_size + comment_size
        return members

    def read_member(self, name: str, offset: int = 0, length: int | None = None) -> bytes:
        """``length`` bytes from ``offset`` of a stored member, to its end if ``length`` is None."""
        member = self.members[name]
        if not member.stored:
            raise BadArchive(f"{name} is compressed")
        if offset < 0 or offset > member.size:
            raise BadArchive(f"{name} has no offset {offset}")
        local = LOCAL.unpack(self.read(member.header_offset, LOCAL.size))
        if local[0] != b"PK\x03\x04":
            raise BadArchive(f"{name} has no local header")
        begin = member.header_offset + LOCAL.size + local[9] + local[10]
        rest = member.size - offset
        return self.read(begin + offset, rest if length is None else min(length, rest))


def _wide_values(extra: bytes, values: list[int]) -> list[int]:
    """Replaces values that only fit 64 bits by those of the ZIP64 extra field, which lists them in this order."""
    at = 0
    while at + 4 <= len(extra):
        kind, size = struct.unpack_from("<HH", extra, at)
        if kind == ZIP64_FIELD:
            wide = iter(struct.unpack_from(f"<{size // 8}Q", extra, at + 4))
            return [next(wide) if v == 0xFFFFFFFF else v for v in values]
        at += 4 + size
    return values
