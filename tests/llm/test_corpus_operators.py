"""Operators on small tables against brute force, round trips and odd rows."""

from __future__ import annotations

import io
import os
import random
import zipfile
import zlib

import numpy as np
import pyarrow as pa
import pytest

from batchlens.llm.components import connected_components
from batchlens.llm.decontamination import find_leaks, subsequence_length, word_places
from batchlens.llm.id_coder import CorruptBlock, Frame, read_frame, write_frame
from batchlens.llm.language_id import ORDERS, Settings, identify_languages, score_texts, train
from batchlens.llm.license_scan import scan_licenses
from batchlens.llm.license_texts import LICENSE_TEXTS
from batchlens.llm.near_dedup import near_duplicates
from batchlens.llm.packing import best_buckets, pack_by_length, packed_documents
from batchlens.llm.quotations import link_quotations, quote_passages
from batchlens.llm import token_files
from batchlens.llm.token_files import CachedTokenizer, describe_token_files, write_token_files
from batchlens.llm.top_k_search import SortedLists, exact_top_k
from batchlens.llm.web_archives import describe_web_archives, write_web_archives
from batchlens.llm.workspace import Workspace
from batchlens.llm.zip_ranges import BadArchive, ZipRanges
from pyspark.sql import functions as F

DOC = "doc_id long, text string, id string, kept int"


def test_near_duplicates_by_brute_force(spark, prose):
    rng = random.Random(1)
    texts = {}
    for group in range(12):
        words = prose(80, group).split()
        for copy in range(6):
            changed = list(words)
            for _ in range(copy):
                changed[rng.randrange(80)] = "other"
            texts[group * 10 + copy] = " ".join(changed)
    texts |= {500: "", 501: "one two", 502: "ONE  two", 503: None}
    sets = {}
    for k, text in texts.items():
        w = (text or "").lower().split()
        sets[k] = {tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} if w else set()
    root = {k: k for k in texts}
    for _ in texts:
        for a in texts:
            for b in texts:
                both = len(sets[a] & sets[b])
                if both and 100 * both >= 75 * len(sets[a] | sets[b]):
                    root[a] = root[b] = min(root[a], root[b])
    docs = spark.createDataFrame([(k, t, "x", 0) for k, t in texts.items()] + [(None, "one two", "x", 0), (501, "one two", "x", 0)], DOC)
    rows = near_duplicates(docs).collect()
    assert len(rows) == len(texts) + 2
    assert {r.doc_id: r.component_id for r in rows if r.doc_id is not None} == root
    assert {r.doc_id: r.n_shingles for r in rows if r.doc_id is not None} == {k: len(s) for k, s in sets.items()}
    assert all(r.kept for r in rows if r.doc_id is None)
    assert near_duplicates(docs.limit(0)).count() == 0


def test_near_duplicates_among_shared_boilerplate(spark):
    # Most documents share about four fifths of their text; some are real near duplicates.
    rng = random.Random(3)
    common = [f"c{k}" for k in range(120)]
    sets, docs = {}, []
    for k in range(260):
        own = [f"u{k // 2 if k % 5 == 0 else k}x{n}" for n in range(rng.randint(24, 40))]
        words = common[: rng.choice([100, 120])] + own
        docs.append((k, " ".join(words)))
        sets[k] = {tuple(words[i : i + 5]) for i in range(len(words) - 4)}
    root = {k: k for k in sets}
    links = [(a, b) for a in sets for b in range(a) if 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b])]
    for _ in sets:
        for a, b in links:
            root[a] = root[b] = min(root[a], root[b])
    assert 0 < len(links) < 20_000
    rows = near_duplicates(spark.createDataFrame(docs, "doc_id long, text string")).collect()
    assert {r.doc_id: r.component_id for r in rows} == root


def test_components_of_a_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(1, 40)] + [(100, 100 + i) for i in range(1, 50)] + [(7, 7)]
    found = connected_components(spark.createDataFrame(links, "a long, b long"), Workspace(spark, "test"))
    assert {r.node: r.component for r in found.collect()} == {i: 1 for i in range(1, 41)} | {100 + i: 100 for i in range(50)}


def test_threshold_algorithm_is_exact():
    rng = np.random.default_rng(2)
    for spread in (2, 50):
        vectors = rng.integers(-spread, spread, (300, 6))
        ids = rng.permutation(300)
        lists = SortedLists(ids, vectors)
        for k in range(0, 300, 17):
            scores = vectors @ vectors[k]
            want = [i for i in np.lexsort((ids, -scores)) if i != k][:10]
            got_ids, got_scores = lists.search(ids[k], vectors[k], 10)
            assert got_ids.tolist() == ids[want].tolist() and got_scores.tolist() == scores[want].tolist()


def test_top_k_leaves_out_odd_vectors(spark):
    rows = [(1, [1, 2]), (2, [3, 1]), (2, [3, 1]), (3, None), (4, [None, 1]), (5, [1]), (6, []), (None, [9, 9])]
    table = spark.createDataFrame(rows, "id long, v array<long>")
    assert [tuple(r) for r in exact_top_k(table, table.filter("id = 1"), 10, "id", "v").collect()] == [(1, 1, 2, 5)]
    assert exact_top_k(table.limit(0), table, 10, "id", "v").count() == 0


def test_language_of_odd_texts(spark):
    known = [(i, "the house and the garden", "en") for i in range(20)] + [(i + 50, "das haus und der garten", "de") for i in range(20)]
    odd = [(90, None, None), (91, "12 !?", None), (92, "DER GARTEN", None), (93, "the garden " * 60_000, None)]
    docs = spark.createDataFrame(known + odd, "doc_id long, text string, lang string").withColumn("score", F.lit("old"))
    got = {r.doc_id: r.lang_pred for r in identify_languages(docs, docs).collect()}
    assert [got[i] for i in (0, 50, 90, 91, 92, 93)] == ["en", "de", "und", "und", "de", "en"]
    assert {r.lang_pred for r in identify_languages(docs, docs.limit(0)).collect()} == {"und"}


def test_language_scores_equal_plain_naive_bayes(spark):
    known = [("en", "the house"), ("en", "the sea"), ("de", "das haus"), ("fr", "la maison"), ("xx", "qq")]
    table = spark.createDataFrame([(i, *row) for i, row in enumerate(known)], "doc_id long, lang string, text string")
    model = train(table, "doc_id", "text", "lang", Settings(buckets=1 << 16))

    def grams(text):
        return [f" {text} "[i : i + n] for n in ORDERS for i in range(len(text) + 3 - n)]

    texts = ["the mouse", "das", "h", "maison " * 30_000, "abc", "zebra"]
    counts = {lang: [g for k, t in known if k == lang for g in grams(t)] for lang in model.languages}
    for text, got in zip(texts, score_texts(texts, model)):
        mine = grams(text)
        for lang, score in zip(model.languages, got):
            total = len(counts[lang]) + 0.1 * (1 << 16)
            tally = {g: (counts[lang].count(g) + 0.1) / total for g in set(mine)}
            want = np.log(sum(k == lang for k, _ in known) / len(known)) + sum(np.log(tally[g]) for g in mine)
            assert abs(score - want) <= 1e-5 * abs(want), (text[:9], lang)
        assert (score_texts([text], model)[0] == got).all()
    many = spark.range(900).selectExpr("id as doc_id", "concat('l', id) as lang", "concat('word', id) as text")
    assert len(train(many, "doc_id", "text", "lang", Settings(cells=1 << 20)).languages) == 900


def test_leaks_verbatim_and_changed(spark, prose):
    items = [(k, prose(30, 900 + k)) for k in range(8)] + [(50, None), (51, " ")]
    changed = items[1][1].split()
    changed[4] = changed[20] = "other"
    docs = [
        (1, prose(200, 1) + " " + items[0][1].upper() + " " + prose(50, 2)),
        (2, prose(45, 3) + " " + " ".join(changed)),
        (3, prose(400, 4)),
        (4, None),
        (5, ""),
    ]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    table = spark.createDataFrame([(*d, "x", 0) for d in docs], DOC)
    assert {(r.doc_id, r.item_id) for r in find_leaks(table, benchmark).collect()} == {(1, 0), (2, 1)}
    assert find_leaks(table, benchmark.limit(0)).count() == 0
    assert find_leaks(table.limit(0), benchmark).count() == 0


def test_reworded_leaks_need_the_answer_or_the_rarest_words(spark, prose):
    common = [f"common{k}" for k in range(16)]
    item = [*common[:8], "zebra", "quartz", *common[8:], "violin", "harbour"]
    reworded = ["other" if w in common[::3] else w for w in item]  # 14 of 20 words stay
    template = ["other" if w not in common[:14] else w for w in item]  # as many, without the rare ones
    docs = [(1, reworded), (2, template), (3, [*reworded, "forty", "two"])] + [(k, common[::-1]) for k in range(10, 40)]
    docs = spark.createDataFrame([(k, f"{prose(20, k)} {' '.join(words)}") for k, words in docs], "doc_id long, text string")
    for answer, want in ((None, {1, 3}), ("forty two", {3})):
        benchmark = spark.createDataFrame([(7, " ".join(item), answer)], "item_id long, text string, answer string")
        assert {r.doc_id for r in find_leaks(docs, benchmark).collect()} == want


def test_leaks_of_a_large_benchmark(spark, prose):
    rng = random.Random(8)
    items = [(k, prose(rng.randint(12, 40), 5000 + k)) for k in range(1100)]
    docs = []
    for k, text in items:
        words = text.split()
        for at in rng.sample(range(len(words)), len(words) // 5):
            words[at] = f"new{at}"
        around = [" ".join(f"w{rng.randrange(9000)}" for _ in range(40)) for _ in range(3)]
        docs.append((k, f"{around[0]} {text} {around[1]}"))
        docs.append((k + 10_000, f"{around[1]} {' '.join(words)} {around[2]}"))
    found = find_leaks(spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string"))
    pairs = {(r.doc_id, r.item_id) for r in found.collect()}
    assert [k for k, _ in items if (k, k) not in pairs] == []
    # A short item of common words can stay unlike a window that is otherwise full of rare ones.
    assert sum((k + 10_000, k) not in pairs for k, _ in items) <= 5


def test_subsequence_length():
    item, words = np.array([1, 2, 3, 2, 5]), np.array([9, 2, 3, 1, 2, 5, 5])
    assert subsequence_length(5, word_places(item), words) == 4


def test_licenses(spark, prose):
    by_name = {form: text for _, form, text in LICENSE_TEXTS}
    docs = [
        (1, prose(100, 1) + "\n" + by_name["MIT text"].lower() + prose(20, 2)),
        (2, prose(9, 3) + " This work is licensed under the GNU General Public License, version 2. " + prose(9, 4)),
        (3, prose(300, 5)),
        (4, None),
        (5, "MIT"),
    ]
    templates = spark.createDataFrame(LICENSE_TEXTS, "license string, form string, text string")
    got = scan_licenses(spark.createDataFrame([(*d, "x", 0) for d in docs], DOC), templates).collect()
    assert {(r.doc_id, r.license, r.containment) for r in got} == {(1, "MIT", 1.0), (2, "GPL-2.0", 1.0)}


def test_licenses_by_brute_force_containment(spark, prose):
    # Templates of all sizes, cut and changed at random, between text of other templates.
    rng = random.Random(12)
    templates = [(f"l{k}", f"form {k}", prose(size, 700 + k)) for k, size in enumerate((5, 9, 20, 21, 40, 80, 150, 300, 900))]
    docs = []
    for k in range(120):
        parts = []
        for _, _, text in rng.sample(templates, 3):
            words = text.split()
            for at in rng.sample(range(len(words)), rng.choice([0, len(words) // 25, len(words) // 12])):
                words[at] = "changed"
            parts += [prose(rng.randrange(60), 3 * k), " ".join(words)]
        docs.append((k, " ".join(parts)))

    def shingles(text):
        words = text.split()
        return {tuple(words[i : i + 5]) for i in range(len(words) - 4)}

    want = {(k, name) for k, text in docs for name, _, t in templates if 100 * len(shingles(text) & shingles(t)) >= 75 * len(shingles(t))}
    tables = spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(templates, "license string, form string, text string")
    assert {(r.doc_id, r.license) for r in scan_licenses(*tables).collect()} == want
    assert scan_licenses(tables[0].limit(0), tables[1]).count() == 0
    assert scan_licenses(tables[0], tables[1].limit(0)).count() == 0


def test_closest_license_and_short_notices(spark, prose):
    notices = " ".join(text for _, form, text in LICENSE_TEXTS if form.endswith("notice"))
    docs = [(k, f"{prose(7, k)} {text} {prose(30, k + 99)}") for k, (_, _, text) in enumerate(LICENSE_TEXTS)]
    docs += [(100 + k, f"{prose(k, k)} {notices}") for k in range(16)]
    templates = spark.createDataFrame(LICENSE_TEXTS, "license string, form string, text string")
    found = {}
    for r in scan_licenses(spark.createDataFrame(docs, "doc_id long, text string"), templates).collect():
        found.setdefault(r.doc_id, set()).add((r.license, r.form))
    for k, (name, form, _) in enumerate(LICENSE_TEXTS):
        assert {n for n, f in found[k] if f == form} == {name}, (name, form)
    assert {"GPL-2.0", "GPL-3.0", "AGPL-3.0", "LGPL-2.1", "BSD-2-Clause", "BSD-3-Clause", "MPL-2.0"} <= {n for n, _, _ in LICENSE_TEXTS}
    every = {(name, form) for name, form, _ in LICENSE_TEXTS if form.endswith("notice")}
    assert all(found[100 + k] == every for k in range(16))


def test_best_buckets_by_brute_force():
    from itertools import combinations

    rng = random.Random(3)
    for _ in range(20):
        highs = np.array(sorted(rng.sample(range(1, 60), 7)))
        rows = np.array([rng.randint(1, 9) for _ in highs])
        costs = []
        for cuts in combinations(range(1, 7), 2):
            edges = [0, *cuts, 7]
            costs.append(sum(rows[a:b].sum() * highs[b - 1] for a, b in zip(edges, edges[1:])))
        assert sum(b.rows * b.high for b in best_buckets(highs, highs, rows, 3)) == min(costs)


def test_packing_keeps_every_row_within_budget(spark):
    docs = spark.range(500).select(F.col("id").alias("doc_id"), (F.col("id") % 90).alias("n")).union(spark.sql("select null, null"))
    rows = pack_by_length(docs, F.col("n"), buckets=4, batch_tokens=200).collect()
    assert len(rows) == 501 and all(r.length <= r.padded_length for r in rows)
    assert all(r.batch_rows * r.padded_length <= 200 for r in rows)
    assert pack_by_length(docs.limit(0), F.col("n")).count() == 0


def test_id_coder_round_trip_and_damage():
    rng = np.random.default_rng(4)
    for n, top in ((0, 1), (1, 1), (700, 3), (3000, 400), (3000, 65536)):
        ids = rng.integers(0, top, n).astype(np.uint16)
        data = write_frame(Frame(np.array([-5, 7]), np.array([n, 0]), ids), 256)
        back = read_frame(data + b"\n")
        assert back.ids.tolist() == ids.tolist() and back.doc_ids.tolist() == [-5, 7]
    damaged = bytearray(data)
    damaged[-9] ^= 1  # one bit changed for the test
    with pytest.raises(CorruptBlock):
        read_frame(bytes(damaged))


def test_coded_ids_take_less_than_their_entropy():
    # Words of several ids, as frequent as in real text: what follows an id is often known.
    rng = np.random.default_rng(5)
    words = [rng.integers(1, 20_000, rng.integers(1, 5)) for _ in range(3000)]
    ids = np.concatenate([words[k % 3000] for k in rng.zipf(1.2, 150_000)]).astype(np.uint16)
    counts = np.bincount(ids)[np.unique(ids)]
    entropy = -(counts * np.log2(counts / len(ids))).sum() / 8
    data = write_frame(Frame(np.array([1]), np.array([len(ids)]), ids))
    assert len(data) < 0.8 * entropy and (read_frame(data).ids == ids).all()


def test_cached_tokenizer_equals_direct_encoding(monkeypatch):
    monkeypatch.setattr(token_files, "CACHED_PIECES", 5000)
    tokenizer = CachedTokenizer(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    rng = random.Random(1)
    ends = ["", "<|endoftext|> x", " <|endoftext|>."]
    for _ in range(10):
        texts = ["".join(rng.choices("ab AB  \n\n\t.,'s'll1 2é漢 \u3000́!?;:<|", k=rng.randint(0, 30))) + rng.choice(ends) for _ in range(2000)]
        want = [e.ids for e in tokenizer.tokenizer.encode_batch(texts, add_special_tokens=False)]
        assert [found.tolist() for found in tokenizer.encode(pa.array(texts))] == want
    assert [len(found) for found in tokenizer.encode(pa.array(["a\0 b", None, ""]))] == [3, 0, 0]


def test_documents_packed_by_their_tokens(spark, tmp_path):
    from tokenizers import Tokenizer

    texts = ["one two  three", "", None, "Größe 12.5 — naïve\n\n end ", "word " * 40_000, "one two  three", " "]
    docs = spark.createDataFrame([(k // 2, text, "x") for k, text in enumerate(texts)], "doc_id long, text string, n_tokens string")
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    tokenizer = Tokenizer.from_file(path)
    want = sorted((k // 2, len(tokenizer.encode(text or "", add_special_tokens=False).ids) + 1) for k, text in enumerate(texts))
    rows = packed_documents(spark, str(tmp_path), path).collect()
    assert sorted((r["doc_id"], r["length"]) for r in rows) == want
    assert all(r["length"] <= r["padded_length"] for r in rows)
    docs.limit(0).write.parquet(str(tmp_path / "none" / "documents.parquet"))
    assert packed_documents(spark, str(tmp_path / "none"), path).count() == 0


def test_token_files_match_direct_encoding(spark):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    texts = ["it's  two   spaces ", None, "", " a\tb\n\n c", "é 漢字 it's", "x" * 5000, "a  b  c\n d"]
    docs = spark.createDataFrame([(9 - k, t) for k, t in enumerate(texts)], "doc_id long, text string")
    folder = Workspace(spark, "test").path("ids")
    write_token_files(docs, folder, path, "doc_id", "text")
    start, want = 0, []
    for doc_id, text in sorted((9 - k, t) for k, t in enumerate(texts)):
        ids = np.array([*Tokenizer.from_file(path).encode(text or "", add_special_tokens=False).ids, 0], "<u4")
        want.append((doc_id, start, len(ids), zlib.crc32(ids.tobytes())))
        start += len(ids)
    assert sorted(map(tuple, describe_token_files(spark, folder).collect())) == want


def test_web_archives(spark):
    page = "<p>é</p>" * 30
    rows = [(3, "http://a/ b\r\n", page), (1, None, page), (2, "u", "short"), (4, "u", "short"), (5, "u", None), (None, "u", page)]
    folder = Workspace(spark, "test").path("pages")
    write_web_archives(spark.createDataFrame(rows, "page_id long, url string, html string"), folder)
    got = {r.page_id: (r.payload_bytes, r.record_type, r.refers_to) for r in describe_web_archives(spark, folder).collect()}
    full = len(page.encode())
    assert got == {
        1: (full, "response", None),
        3: (full, "revisit", 1),
        None: (full, "revisit", 1),
        2: (5, "response", None),
        4: (5, "response", None),
        5: (0, "response", None),
    }


def test_zip_ranges_with_wide_directory():
    out = io.BytesIO()
    with zipfile.ZipFile(out, "w") as package:
        for k in range(66_000):  # more members than the plain directory can count
            package.writestr(f"m{k}", b"")
        package.writestr("é.txt", b"0123456789")
        package.writestr("packed", b"a" * 99, zipfile.ZIP_DEFLATED)
    ranges = ZipRanges.of_bytes(out.getvalue())
    assert len(ranges.members) == 66_002 and ranges.read_member("é.txt", 3, 4) == b"3456"
    with pytest.raises(BadArchive):
        ranges.read_member("packed")
    with pytest.raises(BadArchive):
        ZipRanges.of_bytes(b"none")


def test_quotation_chain(spark):
    assert quote_passages("On Monday Ann wrote:\n> > deep\n> near\n> line\n\nown") == [(2, "deep"), (1, "near\nline"), (0, "own")]
    assert quote_passages("| a | b |\n|---|---|") == [(0, "| a | b |\n|---|---|")]
    # A made-up exchange for the test.
    mails = [
        ("a", 1, "first words"),
        ("a", 2, "> first\n> words\nsecond"),
        ("a", 3, ">> first words\n> second\nthird"),
        ("a", 4, "> never written\nalone"),
        ("b", 5, "> second\nelsewhere"),
        ("b", 6, None),
        ("b", 6, None),
        (None, 7, "x"),
    ]
    rows = link_quotations(spark.createDataFrame(mails, "place string, number long, text string")).collect()
    got = {r.number: (r.answers, r.conversation, r.depth, r.own_text) for r in rows}
    assert got == {
        1: (None, 1, 0, "first words"),
        2: (1, 1, 1, "second"),
        3: (2, 1, 2, "third"),
        4: (None, 4, 0, "alone"),
        5: (None, 5, 0, "elsewhere"),
        6: (None, 6, 0, ""),
    }


def test_quotations_of_repeated_and_partial_passages(spark):
    # A made-up exchange for the test.
    mails = [
        (1, "Thanks, that works."),
        (2, "Is the pump on?\nIt was off. Please look again."),
        (3, "Thanks, that works."),
        (4, "> Thanks, that works.\ngood"),
        (5, "> It was off.\nnow it is on"),
        (6, "> Is the pump on?\n> [...]\nyes"),
        (7, "Thanks, that works."),
    ]
    rows = link_quotations(spark.createDataFrame([("a", *m) for m in mails], "place string, number long, text string"))
    assert {r.number: r.answers for r in rows.collect()} == {1: None, 2: None, 3: None, 4: 3, 5: 2, 6: 2, 7: None}
