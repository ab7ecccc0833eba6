"""The corpus operators on small hand-made rows, against plain Python versions; all texts are made up for the tests."""

from __future__ import annotations

import hashlib
import os
import random
import struct
import time
import zlib
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from lakeferry import storage
from lakeferry.llm import (
    decontamination, jaccard_join, language_id, licenses, line_dedup, packing, quality_rules, repeat_filter, sharding,
    substring_dedup, token_counts,
)
from lakeferry.llm.tables import stored, temporary_tables

SCHEMA = "doc_id long, text string, lang string, size long, N_WORDS string"
BITS = 1 << 20


def tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.fixture(scope="module")
def texts() -> list[tuple[int | None, str | None]]:
    """Odd rows, exact and near copies, shared lines and passages, and one very long text."""
    draw = random.Random(5)
    vocabulary = ["".join(draw.choices("abcdefgh", k=draw.randint(1, 7))) for _ in range(900)]
    prose = lambda n: " ".join(draw.choices(vocabulary, k=n))
    passage, line, base = prose(30), prose(8), prose(120).split()
    rows: list[tuple[int | None, str | None]] = [(i, f"{prose(60)}\n{line}  \n{prose(40)}") for i in range(10)]
    rows += [(i, f"{prose(50)} {passage.upper() if i % 2 else passage} {prose(30)}") for i in range(10, 20)]
    for i in range(20, 50):
        copy = list(base)
        for _ in range(i % 5):
            copy[draw.randrange(len(copy))] = "changed"
        rows.append((i, " ".join(copy)))
    rows += [(50 + i, " ".join(base[: 5 + i])) for i in range(12)]
    rows += [(70, None), (71, ""), (72, " \n\t "), (73, "one"), (74, "One two"), (75, "é" * 40), (76, prose(20_000))]
    return rows + [rows[3], rows[25], (None, prose(30)), (None, None)]


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame([(i, t, None, 7, "kept?") for i, t in texts], SCHEMA)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def test_shards_are_even_and_gapless(docs, texts, empty):
    rows = sharding.assign_shards(docs, shards=4).collect()
    assert len(rows) == len(texts)
    sizes = [sum(r["size"] for r in rows if r.shard == s) for s in range(4)]
    assert sum(sizes) == sum(len((t or "").encode()) + 16 for _, t in texts)
    for shard in range(4):
        slots = sorted(r.slot for r in rows if r.shard == shard)
        assert slots == list(range(len(slots)))
    assert sharding.assign_shards(empty).count() == 0


def test_copies_share_a_shard_and_shards_stay_even(spark):
    draw = random.Random(2)
    rows = [(i, "".join(draw.choices("abcdef ", k=draw.randint(0, 400)))) for i in range(3000)]
    groups = {"copied " * 150: 30, "often " * 30: 60, None: 900, "x": 500}
    rows += [(len(rows) + i, text) for text, n in groups.items() for i in range(n)]
    found = sharding.assign_shards(spark.createDataFrame(rows, "doc_id long, text string"), shards=10).collect()
    sizes = [sum(r["size"] for r in found if r.shard == s) for s in range(10)]
    assert max(sizes) - min(sizes) < 0.05 * sum(sizes) / 10
    shards = {text: {r.shard for r in found if r.text == text} for text in {r.text for r in found}}
    assert all(len(s) == 1 for s in shards.values())
    for shard in range(10):
        slots = sorted(r.slot for r in found if r.shard == shard)
        assert slots == list(range(len(slots)))


def test_only_a_group_larger_than_a_shard_is_cut(spark):
    rows = [(i, "the same text") for i in range(1000)] + [(i, f"own {i}") for i in range(1000, 1600)]
    found = sharding.assign_shards(spark.createDataFrame(rows, "doc_id long, text string"), shards=5).collect()
    counts = [sum(r.shard == s for r in found if r.text == "the same text") for s in range(5)]
    assert sorted(c for c in counts if c) == [250] * 4
    sizes = [sum(r["size"] for r in found if r.shard == s) for s in range(5)]
    assert max(sizes) - min(sizes) < 0.1 * sum(sizes) / 5


def test_repeated_rows_are_one_holder_of_a_line(spark):
    line = "a line that is long enough to count"
    docs = spark.createDataFrame([(1, line), (1, line), (2, line)], "doc_id long, text string")
    assert {r.text for r in line_dedup.drop_repeated_lines(docs, filter_bits=BITS).collect()} == {line}


def test_token_counts_of_texts_and_prefixes(docs, texts, empty):
    path = tokenizer("byte_bpe_50k.json")
    plain = Tokenizer.from_file(path)
    count = lambda text: len(plain.encode(text, add_special_tokens=False).ids)
    rows = token_counts.count_tokens(docs, path, limit=40).collect()
    for row in rows:
        assert (row.n_tokens, row.over_limit) == (count(row.text or ""), count(row.text or "") > 40)
        assert count((row.text or "")[: row.fitting_chars]) <= 40
    counter = token_counts.PrefixCounter(path)
    for word in ["unbelievably", "anorher", "thtiontion", "aaaaaaaa"]:
        assert counter.prefixes(word) == [count(word[:i]) for i in range(len(word) + 1)]
    for text in ["foo, bar.baz, don't.", "it'll  be\n\n ok<|endoftext|> é日本 ", "  ", "\t\n", "a b"]:
        assert counter.measure(text, 100) == (count(text), len(text))
    assert token_counts.count_tokens(empty, path).count() == 0


def test_quality_rules(spark, docs, texts, empty):
    labels = spark.createDataFrame([(i, 1) for i in range(20)] + [(None, 1)], "doc_id long, quality int")
    rows = quality_rules.judge_quality(docs, labels).collect()
    assert len(rows) == len(texts)
    assert all(not r.kept for r in rows if r.base_failed)
    assert {r.doc_id for r in rows if r.kept} >= set(range(5, 15))
    assert quality_rules.judge_quality(empty, labels).count() == 0
    odd = spark.createDataFrame([(1, "a b c a b c\nx #\nx #\n\n \n")], "doc_id long, text string")
    row = quality_rules.judge_quality(odd, labels.limit(0)).first()
    assert (row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines, row.n_repeat_words) == (10, 10, 2, 1, 6)


def test_every_document_grows_a_tree(spark):
    rows = spark.range(30_000).selectExpr("id as doc_id", *(f"if(id = 12345, 900L, 100L) as {c}" for c in quality_rules.STATISTICS))
    forest = quality_rules.grow_forest(rows)
    assert (forest.cut[:, 0] > -np.inf).sum() == 1


def test_language_mixture(spark, empty):
    english, german = "the house and the garden are over there with them ", "das haus und der garten sind dort drüben bei ihnen "
    rows = [(i, (english, german)[i % 2] * 5, ("en", "de")[i % 2]) for i in range(12)]
    languages, model = language_id.trigram_model(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    asked = [(1, english), (2, german * 3), (3, english * 4 + german * 4), (4, None), (5, "12 !"), (6, "")]
    found = language_id.identify_languages(spark.createDataFrame(asked, "doc_id long, text string"), languages, model)
    found = {r.doc_id: r for r in found.collect()}
    assert [found[i].lang_pred for i in (1, 2, 4, 5, 6)] == ["en", "de", "und", "und", "und"]
    assert set(found[3].languages) == {"en", "de"} and 0.3 < found[3].score < 0.7
    none, nothing = language_id.trigram_model(empty)
    assert language_id.identify_languages(spark.createDataFrame(asked, "doc_id long, text string"), none, nothing).first().lang_pred == "und"


SENTENCES = {
    "en": "the house and the garden are over there with them ", "de": "das haus und der garten sind dort drüben bei ihnen ",
    "fr": "la maison et le jardin se trouvent là-bas avec eux ", "es": "los niños juegan cerca del río cuando hace mucho calor ",
}


def test_small_second_language():
    counts = np.stack([np.bincount(language_id._trigrams(text * 50), minlength=language_id.BUCKETS) + 0.5 for text in SENTENCES.values()], 1)
    text = np.bincount(language_id._trigrams(SENTENCES["en"] * 93 + SENTENCES["fr"] * 7), minlength=language_id.BUCKETS)
    found = language_id.proportions(text, counts / counts.sum(0))
    assert [name for name, share in zip(SENTENCES, found) if share] == ["en", "fr"]
    assert 0.9 < found[0] < 0.96


def test_pipeline_keeps_texts_in_several_languages(spark):
    schema = "doc_id long, text string, lang string"
    labelled = [(i, text * 400, lang) for i, (lang, text) in enumerate(SENTENCES.items())]
    asked = [(10, "".join(text * 3 for text in SENTENCES.values()), None), (11, "zxqv kjwq pfft xqzj wvkq jjxq " * 9, None), (12, "12 !", None), (13, None, None)]
    kept = lambda rows: {r.doc_id for r in corpus_pipeline.keep_known_languages(spark, spark.createDataFrame(rows, schema), "").collect()}
    assert kept(labelled + asked) == {0, 1, 2, 3, 10}
    assert kept(asked) == {10, 11}


def test_packing_is_a_round_trip(docs, texts, empty):
    path = tokenizer("word_bpe_49k.json")
    plain = Tokenizer.from_file(path)
    rows = packing.pack_documents(docs, path, capacity=256).collect()
    checks = []
    for _, text in texts:
        ids = [*plain.encode(text or "", add_special_tokens=False).ids, 0]
        checks += [zlib.crc32(struct.pack(f"<{len(p)}I", *p)) for p in (ids[k : k + 256] for k in range(0, len(ids), 256))]
    assert sorted(checks) == sorted(r.ids_crc32 for r in rows)
    for sequence in {r.sequence_id for r in rows}:
        end = 0
        for row in sorted((r for r in rows if r.sequence_id == sequence), key=lambda r: r.offset):
            assert row.offset == end
            end += row.length
        assert end <= 256
    assert packing.pack_documents(empty, path).count() == 0


def test_token_ids_of_odd_words():
    path = tokenizer("word_bpe_49k.json")
    plain = Tokenizer.from_file(path)
    draw = random.Random(8)
    # Made-up texts: every character up to U+024F inside a word, special strings, and random marks between letters.
    odd = [f"{chr(c)} a{chr(c)}B {chr(c)}'s 1{chr(c)}{chr(c)}" for c in range(1, 0x250)]
    odd += ["", " \n", "x<|endoftext|>y <|ENDOFTEXT|>", "DON'T ''s 'll'd", "Σας ΟΔΟΣ e\u0301 中文", "w" * 300]
    odd += ["".join(draw.choices("abstdmleLV'''.,-_<|> \t\n019é²ªİß\x85\xa0\x1c’\u0301", k=12)) for _ in range(3000)]
    found = packing.token_ids(pa.array([*odd, None]), path).to_pylist()
    for text, ids in zip([*odd, ""], found, strict=True):
        expected = plain.encode(text, add_special_tokens=False).ids
        assert ids == struct.pack(f"<{len(expected)}I", *expected), text


def test_latin_words_need_no_normalizer():
    known = packing.WordIds(tokenizer("word_bpe_49k.json"))
    plain, known.tokenizer = known.tokenizer, None
    for word in ("Plain", "accentuée", "Łódź,", "marks!?", "it's", "(1990)"):
        expected = plain.encode(word, add_special_tokens=False).ids
        assert known[word] == struct.pack(f"<{len(expected)}I", *expected)


def test_lower_bound_and_best_fit():
    draw = np.random.default_rng(3)
    for _ in range(30):
        lengths = draw.integers(1, 101, 60)
        assert packing.lower_bound(lengths, 100) <= len(packing.best_fit(lengths, 100)[2])
    assert packing.lower_bound(np.full(9, 51), 100) == 9
    assert packing.lower_bound(np.full(9, 34), 100) == 5


def test_repeated_lines(docs, texts, empty):
    key = lambda line: line.strip(" \t\n\x0b\x0c\r").encode().lower()
    holders: dict[bytes, list[int]] = {}
    for i, text in texts:
        for k in {key(line) for line in (text or "").split("\n") if len(key(line).decode()) >= 20}:
            if i is not None:
                holders.setdefault(k, []).append(i)
    for row in line_dedup.drop_repeated_lines(docs, filter_bits=BITS).collect():
        text = next(t for i, t in texts if i == row.doc_id and (i is not None or (t is None) == (row.text is None)))
        lines = (text or "").split("\n")
        gone = lambda line: row.doc_id is not None and len(holders.get(key(line), [])) >= 3 and max(holders[key(line)]) != row.doc_id
        kept = [line for line in lines if not gone(line)]
        assert (row.n_lines, row.n_dropped, row.text or "") == (len(lines), len(lines) - len(kept), "\n".join(kept))
    assert line_dedup.drop_repeated_lines(empty, filter_bits=BITS).count() == 0


def test_benchmark_passages(spark, docs, texts, empty):
    inside = texts[12][1].split()
    items = [(1, " ".join(inside[52:75])), (2, "One, two!"), (3, None), (4, "..."), (None, "one"), (1, " ".join(inside[52:75]))]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    found = {r.doc_id: r for r in decontamination.mark_contaminated(docs, benchmark).collect()}
    assert {i for i, r in found.items() if r.contaminated} == {*range(10, 20), 74}
    assert (found[12].n_hit, found[12].item_ids, found[74].n_hit, found[74].item_ids) == (23, ["1"], 2, ["2"])
    assert decontamination.mark_contaminated(empty, benchmark).count() == 0
    assert not decontamination.mark_contaminated(docs, benchmark.limit(0)).where("contaminated").count()


def test_near_copies(docs, texts, empty):
    sets = []
    for _, text in texts:
        words = (text or "").encode().lower().split()
        sets.append({tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))} if words else set())
    root = list(range(len(texts)))
    for a, b in combinations(range(len(texts)), 2):
        same_id = texts[a][0] is not None and texts[a][0] == texts[b][0]
        if same_id or sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
            root = [root[a] if r == root[b] else r for r in root]
    ids = lambda r: [texts[i][0] for i in range(len(texts)) if root[i] == r and texts[i][0] is not None]
    expected = {(texts[i][0], len(sets[i]), min(ids(root[i]), default=None)) for i in range(len(texts))}
    rows = jaccard_join.similar_components(docs, filter_bits=BITS).collect()
    assert len(rows) == len(texts)
    assert {(r.doc_id, r.n_shingles, r.component_id) for r in rows} == expected
    assert jaccard_join.similar_components(empty, filter_bits=BITS).count() == 0


def shuffle_files(spark) -> set[str]:
    files = spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().getAllFiles()
    return {name for name in files.mkString("\n").split("\n") if "/shuffle_" in name}


def test_near_copies_free_the_disk(spark, docs):
    """Of all steps only the small result stays, and texts nobody selects are not shuffled for it."""
    files, folders = shuffle_files(spark), set(storage.list_dirs(spark, storage.shared_dir(spark)))
    found = jaccard_join.similar_components(docs, filter_bits=BITS).select("doc_id", "n_shingles", "component_id")
    left = set(storage.list_dirs(spark, storage.shared_dir(spark))) - folders
    assert [name.rpartition("-")[0] for name in left] == ["components"]
    deadline = time.monotonic() + 5
    while shuffle_files(spark) - files and time.monotonic() < deadline:
        time.sleep(0.1)
    assert not shuffle_files(spark) - files
    joins = [line for line in found._jdf.queryExecution().optimizedPlan().toString().splitlines() if "Join " in line]
    assert len(joins) == 1 and "text" not in joins[0]


def test_temporary_tables_go_with_their_block(spark):
    before = set(storage.list_dirs(spark, storage.shared_dir(spark)))
    tables = lambda: {name.rpartition("-")[0] for name in set(storage.list_dirs(spark, storage.shared_dir(spark))) - before}
    with temporary_tables(spark, "result"):
        with temporary_tables(spark, "handed-on"):
            handed_on = stored(stored(spark.range(3), "inner"), "handed-on")
            assert tables() == {"inner", "handed-on"}
        assert tables() == {"handed-on"}
        result = stored(handed_on, "result")
    assert tables() == {"result"} and result.count() == 3


def python_workers(df) -> int:
    """The most Python steps of a plan that run in one task, where each has a worker of its own."""
    most, above = 0, []
    for line in df._jdf.queryExecution().executedPlan().toString().splitlines():
        name = line.lstrip(" :+-*(0123456789)")
        above = [(depth, steps) for depth, steps in above if depth < len(line) - len(line.lstrip(" :+-"))]
        steps = 0 if "Exchange" in name.split()[0] else (above[-1][1] if above else 0) + name.startswith(("ArrowEvalPython", "MapInArrow"))
        above.append((len(line) - len(line.lstrip(" :+-")), steps))
        most = max(most, steps)
    return most


def test_tasks_need_one_python_worker(spark, docs, monkeypatch):
    """Workers stay alive and keep their memory, so a second one for each task costs every later job of an executor."""
    found = []
    for module in (jaccard_join, decontamination):
        plain = module.stored
        monkeypatch.setattr(module, "stored", lambda df, label, plain=plain: found.append((label, python_workers(df))) or plain(df, label))
    items = spark.createDataFrame([("a", "one two")], "item_id string, text string")
    for result in (jaccard_join.similar_components(docs, filter_bits=BITS), decontamination.mark_contaminated(docs, items)):
        found.append(("result", python_workers(result)))
    assert max(n for _, n in found) == 1, found


def test_single_hashes_leave_the_filter_of_repeats_empty(spark):
    def collect(batches):
        for batch in batches:
            yield repeat_filter.batch_rows(batch.column(0).to_numpy().view(np.uint64))

    hashes = spark.range(400_000).selectExpr("xxhash64(id) as hash")
    repeated = hashes.limit(100)
    rows = hashes.unionByName(repeated).mapInArrow(collect, repeat_filter.SCHEMA)
    found = repeat_filter.build(rows, bits=1 << 18).value
    values = lambda df: df.toPandas()["hash"].to_numpy().view(np.uint64)
    assert repeat_filter.suspects(found, values(repeated)).all()
    assert repeat_filter.suspects(found, values(hashes)).mean() < 0.1


def test_filter_size_follows_the_texts(spark):
    texts = spark.range(1000).selectExpr("repeat('word ', 20000) as text")
    assert repeat_filter.bits_for(texts.limit(0)) == repeat_filter.LEAST_BITS
    assert repeat_filter.bits_for(texts) == 1 << 22


def test_similar_sets_share_a_signature():
    draw = np.random.default_rng(1)
    for size in [4, 5, 8, 12, 16, 21, 27, 40, 90, 400]:
        for _ in range(20):
            a = draw.integers(0, 2**63, size, dtype=np.uint64)
            b = a[: -(-size * 8 // 10)]
            found = jaccard_join.signatures(np.concatenate([a, b]), np.array([len(a), len(b)]), 80)
            owner, signs = found
            assert set(signs[owner == 0]) & set(signs[owner == 1]), size


def test_licenses(spark, empty):
    mit = licenses.TEXTS["MIT"]
    rows = [
        (1, "Copyright (c) 2020 Nobody\n\n" + mit.upper().replace("\n", "\n\n")), (2, "Some text.\nreleased under the MIT Licence\n"),
        (3, "the copyright of 3 songs"), (4, None), (5, "..."),
    ]
    found = licenses.scan_licenses(spark.createDataFrame(rows, "doc_id long, text string"), licenses.known_licenses(spark))
    found = {r.doc_id: (r.license_id, r.notices) for r in found.collect()}
    assert found == {1: ("MIT", []), 2: (None, ["MIT"]), 3: (None, []), 4: (None, []), 5: (None, [])}
    assert licenses.scan_licenses(empty, licenses.known_licenses(spark)).count() == 0


def test_whole_license_texts_and_file_headers(spark):
    usual = {
        "MIT": "MIT License", "ISC": "ISC License", "Apache-2.0": "Apache License", "MPL-2.0": "Mozilla Public License Version 2.0",
        "BSD-2-Clause": "Redistribution and use", "BSD-3-Clause": "Redistribution and use", "GPL-2.0-only": "GNU GENERAL PUBLIC LICENSE",
        "GPL-3.0-only": "GNU GENERAL PUBLIC LICENSE", "LGPL-3.0-only": "GNU LESSER GENERAL PUBLIC LICENSE",
        "CC-BY-4.0": "Attribution 4.0", "CC-BY-SA-4.0": "Attribution-ShareAlike 4.0",
    }
    rows = [(name, "Copyright 2020 Nobody\n" + licenses.TEXTS[name][licenses.TEXTS[name].index(start):]) for name, start in usual.items()]
    bsd = licenses.TEXTS["BSD-3-Clause"].replace("the copyright holder nor", "Nobody Inc. nor").replace("\n3. ", "\n * ")
    rows += [("bullets", bsd.replace("\n1. ", "\n * ").replace("\n2. ", "\n * "))]
    rows += [("short", licenses.TEXTS["Apache-2.0"].split("   APPENDIX")[0])]
    apache = '# Licensed under the Apache License, Version 2.0 (the "License");\n# you may not use this file\nimport os'
    gnu = """ * it under the terms of the GNU General Public License as published by
 * the Free Software Foundation, either version 3 of the License, or
 * (at your option) any later version."""
    rows += [("apache header", apache), ("gnu header", gnu)]
    found = licenses.scan_licenses(spark.createDataFrame(rows, "doc_id string, text string"), licenses.known_licenses(spark))
    found = {r.doc_id: r for r in found.collect()}
    whole = {name: name for name in usual} | {"bullets": "BSD-3-Clause", "short": "Apache-2.0", "apache header": None, "gnu header": None}
    assert {name: r.license_id for name, r in found.items()} == whole
    assert (found["apache header"].notices, found["gnu header"].notices) == (["Apache-2.0"], ["GPL-3.0-or-later"])


def test_repeated_substrings(docs, texts, empty):
    first: dict[tuple, int] = {}
    for i, text in texts:
        words = (text or "").encode().split()
        for k in range(len(words) - 12):
            if i is not None:
                window = tuple(words[k : k + 13])
                first[window] = min(i, first.get(window, i))
    expected = set()
    for i, text in texts:
        words, gone = (text or "").encode().split(), set()
        for k in range(len(words) - 12):
            if i is not None and first[tuple(words[k : k + 13])] < i:
                gone |= set(range(k, k + 13))
        kept = b" ".join(w for k, w in enumerate(words) if k not in gone)
        expected.add((i, len(words), len(gone), hashlib.sha256(kept).hexdigest()))
    rows = substring_dedup.remove_repeated_spans(docs, filter_bits=BITS).collect()
    assert len(rows) == len(texts)
    assert {(r.doc_id, r.n_words, r.n_removed, hashlib.sha256((r.text or "").encode()).hexdigest()) for r in rows} == expected
    assert substring_dedup.remove_repeated_spans(empty, filter_bits=BITS).count() == 0


def test_pipeline_stages_keep_clean_documents_once(spark, tmp_path):
    draw = random.Random(9)
    vocabulary = {"en": "the of and to in that was for with his".split(), "fr": "le la les des une est dans pour que qui".split()}
    prose = lambda lang, n: " ".join(draw.choice(vocabulary[lang]) + draw.choice("aeiou") for _ in range(n))
    item, line = prose("en", 40), prose("fr", 12)
    rows = [(i, prose("en" if i % 2 else "fr", 90) + "\n" + line, "en" if i % 2 else "fr") for i in range(40)]
    near = prose("en", 200)
    rows += [(50, near, "en"), (51, near + " end", "en"), (51, near + " end", "en"), (52, f"{prose('en', 30)} {item}", "en"), rows[3]]
    rows += [(60, None, None), (61, "", None), (62, "12 34 !!", None)]
    docs = spark.createDataFrame([(*r, "web", 0) for r in rows], "doc_id long, text string, lang string, source string, n_chars long")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        before, docs = docs, corpus_pipeline.stored(stage(spark, docs, str(tmp_path)), "stage")
        assert docs.columns == before.columns, name
        assert stage(spark, before.limit(0), str(tmp_path)).count() == 0, name
    kept = sorted(r.doc_id for r in docs.collect())
    assert kept == [*range(40), 50]
    assert sum(line in r.text for r in docs.collect()) == 1
    pieces = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert sorted(r.doc_id for r in pieces if r.piece == 0) == kept


def test_packing_over_several_partitions(spark):
    draw = random.Random(4)
    rows = [(i, " ".join(draw.choices(["one", "two", "three", "tree"], k=draw.randint(1, 2600)))) for i in range(120)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(5)
    pieces = packing.pack_documents(docs, tokenizer("word_bpe_49k.json")).collect()
    filled: dict[int, list] = {}
    for piece in pieces:
        filled.setdefault(piece.sequence_id, []).append((piece.offset, piece.length))
    for parts in filled.values():
        parts.sort()
        assert [o for o, _ in parts] == [sum(n for _, n in parts[:i]) for i in range(len(parts))]
        assert sum(n for _, n in parts) <= 2048
    least = -(-sum(p.length for p in pieces) // 2048)
    assert least <= len(filled) <= least + 2
