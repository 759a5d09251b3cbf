"""Texts of common open licences and the notices that point to them, as templates for the licence scan."""

from importlib.resources import files

MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
documentation files (the "Software"), to deal in the Software without restriction, including without limitation the
rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit
persons to whom the Software is furnished to do so, subject to the following conditions: The above copyright notice and
this permission notice shall be included in all copies or substantial portions of the Software. THE SOFTWARE IS PROVIDED
"AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF
MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS
BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM,
OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""

ISC = """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby
granted, provided that the above copyright notice and this permission notice appear in all copies. THE SOFTWARE IS
PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF
MERCHANTABILITY AND FITNESS."""

BSD_2 = """Redistribution and use in source and binary forms, with or without modification, are permitted provided that
the following conditions are met: 1. Redistributions of source code must retain the above copyright notice, this list of
conditions and the following disclaimer. 2. Redistributions in binary form must reproduce the above copyright notice, this
list of conditions and the following disclaimer in the documentation and/or other materials provided with the
distribution."""

BSD_3 = f"""{BSD_2} 3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or
promote products derived from this software without specific prior written permission."""

BSD_DISCLAIMER = """THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED
WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE
ARE DISCLAIMED."""

APACHE_2 = """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance
with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0 Unless required by
applicable law or agreed to in writing, software distributed under the License is distributed on an "AS IS" BASIS,
WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied."""

MPL_2 = """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not
distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/."""


def _gnu_header(work: str, license: str, version: str) -> str:
    return f"""This {work} is free software: you can redistribute it and/or modify it under the terms of the GNU {license} Public
License as published by the Free Software Foundation, either version {version} of the License, or (at your option) any later
version. This {work} is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the
implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE."""


def _full_text(license: str) -> str:
    return files("batchlens.llm").joinpath("licenses", f"{license}.txt").read_text("utf-8")


LICENSE_TEXTS = [
    ("MIT", "MIT text", MIT),
    ("ISC", "ISC text", ISC),
    ("BSD-2-Clause", "BSD text", BSD_2),
    ("Apache-2.0", "Apache header", APACHE_2),
    ("BSD-3-Clause", "BSD text", BSD_3),
    # With the disclaimer, the place where it follows the conditions tells the two apart even side by side.
    ("BSD-2-Clause", "BSD text with disclaimer", f"{BSD_2} {BSD_DISCLAIMER}"),
    ("BSD-3-Clause", "BSD text with disclaimer", f"{BSD_3} {BSD_DISCLAIMER}"),
    ("MPL-2.0", "MPL header", MPL_2),
    ("GPL-2.0", "GPL header", _gnu_header("program", "General", "2")),
    ("GPL-3.0", "GPL header", _gnu_header("program", "General", "3")),
    ("AGPL-3.0", "GPL header", _gnu_header("program", "Affero General", "3")),
    ("LGPL-2.0", "GPL header", _gnu_header("library", "Library General", "2")),
    ("LGPL-2.1", "GPL header", _gnu_header("library", "Lesser General", "2.1")),
    ("LGPL-2.1", "GPL header", _gnu_header("program", "Lesser General", "2.1")),
    ("LGPL-3.0", "GPL header", _gnu_header("library", "Lesser General", "3")),
    ("LGPL-3.0", "GPL header", _gnu_header("program", "Lesser General", "3")),
    ("Apache-2.0", "Apache text", _full_text("Apache-2.0")),
    ("MPL-2.0", "MPL text", _full_text("MPL-2.0")),
    *[(name, "GPL text", _full_text(name)) for name in ("GPL-2.0", "GPL-3.0", "AGPL-3.0", "LGPL-2.1", "LGPL-3.0")],
    ("MIT", "MIT release notice", "Released under the MIT License."),
    ("MIT", "MIT notice", "Licensed under the MIT License."),
    ("Apache-2.0", "Apache notice", "Licensed under the Apache License, Version 2.0."),
    ("GPL-2.0", "GPL notice", "This work is licensed under the GNU General Public License, version 2."),
    ("GPL-3.0", "GPL notice", "This work is licensed under the GNU General Public License, version 3."),
    ("CC-BY-4.0", "Creative Commons notice", "Licensed under CC BY 4.0."),
    ("CC-BY-SA-4.0", "Creative Commons notice", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-NC-4.0", "Creative Commons notice", "Licensed under CC BY-NC 4.0."),
]
"""Licence, form and wording of each template.  Of templates with one form, only the closest counts at a place."""
