"""Operators on texts against plain versions over small rows that the tests make up."""

from __future__ import annotations

import random
import re

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tidewater.llm import personal_data, quality
from tidewater.llm.decontamination import decontaminate, find_benchmark
from tidewater.llm.jaccard_join import jaccard_components, keep_one
from tidewater.llm.packing import pack_documents, packed
from tidewater.llm.repeated_strings import remove_repeated_strings
from tidewater.llm.repeated_windows import remove_repeated_windows
from tidewater.llm.sharding import shard_documents
from tidewater.llm.token_files import EliasFano, read_token_files, write_token_files
from tidewater.llm.texts import chunks
from tidewater.llm.tokens import Encoder, tokenizer_text

COLUMNS = "doc_id long, text string, n_words long, hits string, id string"


def passages(seed: int, n: int, vocabulary: int = 400) -> list[str]:
    rng = random.Random(seed)
    return [" ".join(f"w{rng.randrange(vocabulary)}é" for _ in range(rng.randrange(20, 60))) for _ in range(n)]


@pytest.fixture(scope="module")
def texts() -> list[str | None]:
    """Made-up texts: shared passages, copies, near copies, a repetitive one, a long one, null, empty and blank ones."""
    rng, shared = random.Random(5), passages(1, 6)
    own = passages(2, 40, 5000)
    mixed = [f"{t}\n{rng.choice(shared)}\t{rng.choice(own)}" for t in own]
    near = [own[0] + " " + own[1] + f" end{i}" for i in range(12)]
    return [*mixed, *own[:5], *own[:5], *near, "la " * 300, " ".join(own), None, "", " \n\t", "short", "short", "x" * 3000]


@pytest.fixture(scope="module")
def docs(spark, texts):
    """With further columns whose names the operators use themselves, null or not."""
    return spark.createDataFrame([(i, t, None, "x", None) for i, t in enumerate(texts)], COLUMNS).repartition(3)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], COLUMNS)


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def test_repeated_windows(docs, texts, nothing):
    got = {r.doc_id: r for r in remove_repeated_windows(docs, size=20).collect()}
    seen: set[tuple] = set()
    for i, text in enumerate(texts):
        found = words(text)
        kept = [True] * len(found)
        for k in range(len(found) - 19):
            window = tuple(found[k:k + 20])
            if window in seen:
                kept[k:k + 20] = [False] * 20
            seen.add(window)
        assert got[i].text == " ".join(w for w, k in zip(found, kept) if k)
        assert (got[i].n_words, got[i].n_removed) == (len(found), kept.count(False))
    assert remove_repeated_windows(nothing).count() == 0


def test_repeated_strings(docs, texts, nothing):
    got = {r.doc_id: r for r in remove_repeated_strings(docs, length=50).collect()}
    seen: set[bytes] = set()
    for i, text in enumerate(texts):
        raw = (text or "").encode()
        own = {raw[k:k + 50] for k in range(len(raw) - 49)}
        kept = np.ones(len(raw), bool)
        for k in range(len(raw) - 49):
            if raw[k:k + 50] in seen:
                kept[k:k + 50] = False
        seen |= own
        assert bytes(got[i].content) == np.frombuffer(raw, np.uint8)[kept].tobytes()
    assert remove_repeated_strings(nothing).count() == 0


def test_jaccard_components(docs, texts, nothing):
    sets = []
    for text in texts:
        w = words(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets.append({tuple(w[i:i + 4]) for i in range(max(1, len(w) - 3))} if w else set())
    root = list(range(len(sets)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and 100 * len(a & b) >= 85 * len(a | b):
                low, high = sorted((root[i], root[j]))
                root = [low if r == high else r for r in root]
    grouped = jaccard_components(docs)
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in grouped.collect()} == {i: (len(s), root[i]) for i, s in enumerate(sets)}
    kept = keep_one(docs, grouped)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == set(root)
    assert jaccard_components(nothing).count() == 0


def test_one_of_each_group_stays_whatever_the_ids(spark, scratch):
    """An id that stands for a copy and for a text of its own, rows that repeat, and copies without an id."""
    a, b, c, d = passages(7, 4, 5000)
    rows = [(7, a), (3, a), (7, b), *[(9, c)] * 3, (None, d), (12, d), (11, d), (None, None)]
    spark.createDataFrame(rows, "doc_id long, text string").repartition(3).write.parquet(f"{scratch}/docs")
    kept = corpus_pipeline.distinct_documents(spark, spark.read.parquet(f"{scratch}/docs"), scratch)
    assert kept.columns == ["doc_id", "text"]
    assert sorted(map(tuple, kept.collect()), key=str) == sorted([(3, a), (7, b), (9, c), (11, d), (None, None)], key=str)


def test_benchmark(spark, docs, texts, nothing):
    item = " ".join(words(texts[3])[5:25]).upper().replace("É", "é")
    benchmark = spark.createDataFrame([(7, item), (8, "short"), (9, None), (None, "never seen")], "item_id long, text string")
    found = {r.doc_id: r for r in find_benchmark(docs, benchmark).collect()}
    assert found[3]["items"] == ["7"] and [tuple(h) for h in found[3]["hits"]] == [(5, 25)]
    assert [i for i, t in enumerate(texts) if t == "short"] == [i for i, r in found.items() if r["items"] == ["8"]]
    assert 3 not in {r.doc_id for r in decontaminate(docs, benchmark).collect()}
    cut = decontaminate(docs, benchmark, remove="spans")
    assert cut.count() == len(texts) and find_benchmark(cut, benchmark).where("size(hits) > 0").count() == 0
    assert decontaminate(docs, nothing.selectExpr("doc_id item_id", "text")).count() == len(texts)
    assert decontaminate(nothing, benchmark).count() == 0


def test_sharding(docs, texts, nothing):
    rows = shard_documents(docs).collect()
    assert {r.grown_shard for r in rows if r.grown_shard != r.shard} <= {8}
    for shard in range(8):
        own = sorted(r.slot for r in rows if r.shard == shard)
        assert own == list(range(len(own)))
    heavy = shard_documents(docs, weights=(1.0, 0.01)).where("shard = 0").count()
    assert heavy > 0.8 * len(texts)
    assert shard_documents(nothing).count() == 0


@pytest.mark.parametrize("values", [[0], [5], [1, 1, 1], [0, 3, 3, 90, 4000, 4001], list(range(0, 90_000, 7))])
def test_elias_fano(values):
    code = EliasFano.from_bytes(EliasFano.of(np.array(values)).to_bytes())
    assert code.select(0, len(values)).tolist() == values
    assert [code[i] for i in range(0, len(values), 97)] == values[::97]
    assert code.select(len(values) // 3, len(values) // 2).tolist() == values[len(values) // 3:][:len(values) // 2]
    with pytest.raises(IndexError):
        code[len(values)]


@pytest.mark.parametrize("name, spaces", [("byte_bpe_50k.json", "kept"), ("word_bpe_49k.json", "dropped")])
def test_ids_equal_those_of_whole_texts(name, spaces):
    """Texts made up of pieces that tokenizers treat specially, some cut across two documents."""
    from tokenizers import Tokenizer
    rng, source = random.Random(5), tokenizer_text(name)
    parts = ["<|endoftext|>", "<|startoftext|>", "<|endof", "text|>", "<|ENDOFTEXT|>", " ", "\n", "a", "Word", "'s", "12", "|", "<", "é", "\u00a0", "!"]
    texts = ["".join(rng.choices(parts, k=rng.randrange(9))) for _ in range(5000)]
    batch = pa.RecordBatch.from_arrays([pa.array(range(len(texts))), pa.array(texts)], ["id", "text"])
    own, plain = Encoder(source, spaces), Tokenizer.from_str(source)
    found = [own.encode(c) for c in chunks([batch], 1000)]
    want = [plain.encode(t, add_special_tokens=False).ids for t in texts]
    assert np.concatenate([n for _, n in found]).tolist() == [len(w) for w in want]
    assert np.concatenate([ids for ids, _ in found]).tolist() == [i for w in want for i in w]


def test_token_files_round_trip(spark, docs, texts, nothing, scratch):
    from tokenizers import Tokenizer
    source = tokenizer_text("byte_bpe_50k.json")
    plain, at = Tokenizer.from_str(source), 0
    write_token_files(docs, f"{scratch}/tokens", source, end_id=2)
    for r in read_token_files(spark, f"{scratch}/tokens").orderBy("doc_id").collect():
        ids = [*plain.encode(texts[r.doc_id] or "", add_special_tokens=False).ids, 2]
        assert r.start == at and np.frombuffer(r.ids, "<u4").tolist() == ids
        at += len(ids)
    write_token_files(nothing, f"{scratch}/none", source, end_id=2)
    assert read_token_files(spark, f"{scratch}/none").count() == 0


def test_packing(docs, texts, nothing):
    from tokenizers import Tokenizer
    source = tokenizer_text("word_bpe_49k.json")
    rows = pack_documents(docs, source, end_id=1, size=256, spaces="dropped").orderBy("doc_id", "piece").collect()
    plain = Tokenizer.from_str(source)
    for i, text in enumerate(texts):
        ids = np.concatenate([np.frombuffer(r.ids, "<u4") for r in rows if r.doc_id == i])
        assert ids.tolist() == [*plain.encode(text or "", add_special_tokens=False).ids, 1]
    for sequence in {r.sequence_id for r in rows}:
        end = 0
        for r in sorted((r for r in rows if r.sequence_id == sequence), key=lambda r: r.offset):
            assert r.offset == end
            end += r.length
        assert end <= 256
    assert pack_documents(nothing, source, end_id=1).count() == 0


def test_local_search_empties_bins():
    # Best fit alone leaves three bins: 6 + 3, 5 + 2 + 2 and 2.
    assert len(packed([6, 5, 3, 2, 2, 2], 10)) == 2


def test_quality_on_held_out_texts(spark, nothing):
    rng = random.Random(3)
    rows = [(i, " ".join(rng.choice(passages(i, 1)[0].split()) + ("###" if i % 4 == 0 else "") for _ in range(30)), int(i % 4 > 0)) for i in range(600)]
    docs = spark.createDataFrame([(i, t) for i, t, _ in rows], "doc_id long, text string")
    labels = spark.createDataFrame([(i, q) for i, _, q in rows if i % 5], "doc_id long, quality int")
    scores = {r.doc_id: r.score for r in quality.score(docs, quality.fit(docs, labels)).collect()}
    assert np.mean([(scores[i] >= 0.5) == bool(q) for i, _, q in rows if i % 5 == 0]) > 0.95
    blank = quality.fit(nothing, labels)
    assert {r.score for r in quality.score(docs, blank).limit(5).collect()} == {0.5}
    assert quality.score(nothing, blank).count() == 0


def test_personal_data(spark, nothing):
    # Made-up contact data; the second card number fails its checksum.
    text = "é a.b@mail.example.com, 10.2.3.4 and 999.2.3.4; 4111 1111 1111 1111 4111111111111112 +1 (546) 555-9275 x"
    docs = spark.createDataFrame([(1, text), (2, None), (3, ""), (4, "clean 12 words.")], "doc_id long, text string")
    model = personal_data.fit(docs)
    found = {r.doc_id: [(personal_data.KINDS[s.kind], (text if r.doc_id == 1 else "")[s.start:s.end]) for s in r.base_spans]
             for r in personal_data.find_personal_data(docs, model).collect()}
    assert found[1] == [("email", "a.b@mail.example.com"), ("ip", "10.2.3.4"), ("phone", "+1 (546) 555-9275")]
    assert found[2] == found[3] == found[4] == []
    clean = {r.doc_id: r.text for r in personal_data.redact(docs, model).collect()}
    assert clean[1].startswith("é [EMAIL], [IP] and 999") and clean[2] is None and clean[4] == "clean 12 words."
    assert personal_data.redact(nothing, personal_data.fit(nothing)).count() == 0


def test_personal_data_is_learned_from_all_documents(spark):
    """Few examples among many documents are enough, wherever they are."""
    # Made-up addresses; the parts over 255 make every second one invalid.
    address = F.when(F.col("id") % 2000 == 0, "host 10.2.3.4 up").when(F.col("id") % 2000 == 1, "host 10.2.3.999 up")
    docs = spark.range(100_000).select(F.col("id").alias("doc_id"), F.coalesce(address, F.lit("up")).alias("text"))
    assert personal_data.fit(docs).sql is not None
