"""The training-data operators against brute force, round trips and planted cases, on small made-up rows."""

from __future__ import annotations

import random
import time
import tracemalloc
import zlib
from hashlib import sha256
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from logweave.llm import neighbours, packing, quality, repeats, similar_sets, token_codec, token_counts, toxicity, training_order
from logweave.llm.block_labeller import train
from logweave.llm.bpe import encode, encoding, read_vocabulary, tokenizer_file
from logweave.llm.example_pages import example_pages
from logweave.llm.html_blocks import blocks
from logweave.llm.main_text import extract_main_text

SCHEMA = "doc_id long, text string, shard string, score string"  # the last two clash with names used inside


def odd_rows() -> list[tuple]:
    """Made-up texts with nulls, blanks, repeats, near copies, special tokens and one long text."""
    pick = random.Random(4)
    words = ["".join(pick.choices("abcdefgh\N{LATIN SMALL LETTER E WITH ACUTE}", k=pick.randint(1, 7))) for _ in range(300)]
    texts = [" ".join(pick.choices(words, k=pick.randint(1, 160))) for _ in range(60)]
    near = [" ".join(["changed", *text.split()[1:]]) for text in texts[:20]]
    extra = [None, "", "  \n\t ", "one", "a<|endoftext|>b  c", "\N{CJK UNIFIED IDEOGRAPH-6F22}" * 40, " ".join(pick.choices(words, k=30_000))]
    return [(k, text, None, "x") for k, text in enumerate(texts + near + texts[:10] + extra)]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(odd_rows(), SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def test_token_counts_and_packing_agree_with_the_tokenizers_library(docs):
    path = tokenizer_file("byte_bpe_50k.json")
    library = Tokenizer.from_file(path)
    ids = {k: library.encode(text or "", add_special_tokens=False).ids for k, text, *_ in odd_rows()}
    counts = {r.doc_id: r for r in token_counts.count_tokens(docs, path).collect()}
    assert {k: r.n_tokens for k, r in counts.items()} == {k: len(x) for k, x in ids.items()}
    assert all(r.over_limit == (r.n_tokens > 512) for r in counts.values())
    for k, text, *_ in odd_rows():
        cut = (text or "").encode()[:counts[k].fit_bytes].decode()
        assert len(library.encode(cut, add_special_tokens=False).ids) <= 512

    rows = sorted(packing.pack_texts(docs).collect(), key=lambda r: (r.sequence_id, r.offset))
    end = {}
    for r in rows:
        whole = np.array([*ids[r.doc_id], 0], "<u4")
        assert r.ids_crc32 == zlib.crc32(whole[r.start:r.start + r.length])
        assert r.offset == end.get(r.sequence_id, 0)
        end[r.sequence_id] = r.offset + r.length
    assert max(end.values()) <= 2048 and sum(end.values()) == sum(len(x) + 1 for x in ids.values())
    assert len(end) <= -(-sum(end.values()) // 2048) + 1


def test_prefix_counts_are_those_of_each_prefix():
    counter = token_counts.PrefixCounter(read_vocabulary(None, tokenizer_file("byte_bpe_50k.json")))
    library = Tokenizer.from_file(tokenizer_file("byte_bpe_50k.json"))
    for word in (" international", "aaaaaaaaaaaaaaaa", "thatouthe"):
        expected = [len(library.encode(word[:k], add_special_tokens=False).ids) for k in range(len(word) + 1)]
        assert list(counter.piece_prefixes(word.encode())) == expected


def test_memory_for_a_long_piece_grows_with_its_length():
    counter = token_counts.PrefixCounter(read_vocabulary(None, tokenizer_file("byte_bpe_50k.json")))
    library = Tokenizer.from_file(tokenizer_file("byte_bpe_50k.json"))
    text = "".join(random.Random(5).choices("etaoinshrdlu", k=8000))
    tracemalloc.start()
    _, counts = counter.pieces(text)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert sum(counts) == len(library.encode(text, add_special_tokens=False).ids)
    assert peak < 1000 * len(text)


def test_decoding_returns_the_same_bytes(docs):
    path = tokenizer_file("byte_bpe_multi_50k.tiktoken")
    decoded = token_codec.decode_documents(token_codec.encode_documents(docs, path), path).collect()
    assert {r.doc_id: bytes(r.decoded) for r in decoded} == {k: (text or "").encode() for k, text, *_ in odd_rows()}


@pytest.mark.parametrize(("n", "percent"), [(3, 90), (5, 80)])
def test_similar_documents_equal_all_pairs_comparison(docs, n, percent):
    sets, label = {}, {}
    for k, text, *_ in odd_rows():
        words = (text or "").lower().encode().split()
        sets[k] = {tuple(words[i:i + n]) for i in range(max(1, len(words) - n + 1))} if words else set()
        label[k] = k
    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                low, high = sorted((label[a], label[b]))
                label = {k: low if x == high else x for k, x in label.items()}
    found = similar_sets.similar_documents(docs, n, percent).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == {k: (len(sets[k]), label[k]) for k in sets}


def test_large_groups_are_compared_across_their_parts(docs, monkeypatch):
    whole = {r.doc_id: r.component_id for r in similar_sets.similar_documents(docs, 3, 60).collect()}
    monkeypatch.setattr(similar_sets, "GROUP_SIZE", 1)
    assert {r.doc_id: r.component_id for r in similar_sets.similar_documents(docs, 3, 60).collect()} == whole


def test_groups_of_long_texts_are_cut_by_their_ngrams(spark):
    members = spark.range(1, 401).select(F.col("id").alias("set_key"), F.lit(0).cast("long").alias("leader"))
    sizes = members.select("set_key", F.lit(16_000).cast("long").alias("n_shingles"))
    largest = similar_sets.dealt_to_parts(members, sizes).groupBy("part").count().agg(F.max("count")).first()[0]
    assert largest * 16_000 < 2 * similar_sets.GROUP_SHINGLES


def test_documents_without_id_stay_whole_and_cut_nothing(spark):
    passage = "".join(random.Random(6).choices("etaoin shrdlu", k=200))
    rows = [(None, passage), (2, passage + " two"), (None, passage), (1, passage)]
    found = repeats.without_repeats(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id or 0, r.n_removed) for r in found) == [(0, 0), (0, 0), (1, 0), (2, 200)]


@pytest.mark.parametrize("common", [repeats.COMMON, 3, 0], ids=["by-anchor", "mixed", "string-by-string"])
def test_repeats_equal_a_search_of_every_string(docs, common):
    earlier, expected = {}, {}
    for k, text, *_ in odd_rows():
        raw = (text or "").encode()
        gone = np.zeros(len(raw), bool)
        for i in range(len(raw) - 49):
            if earlier.setdefault(raw[i:i + 50], k) < k:
                gone[i:i + 50] = True
        runs = int(gone[:1].sum() + (gone[1:] & ~gone[:-1]).sum())
        expected[k] = (len(raw), int(gone.sum()), runs, sha256(bytes(np.frombuffer(raw, np.uint8)[~gone])).hexdigest())
    found = repeats.without_repeats(docs, common=common).withColumn("digest", F.sha2("kept", 256)).collect()
    assert {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, r.digest) for r in found} == expected


def test_repeats_of_a_common_string_are_settled_before_the_shuffle():
    hashes = np.repeat(np.array([7, 9], np.uint64), [5000, 1])
    docs = np.append(np.arange(5000)[::-1], 3)
    held = repeats.Strings(hashes, docs, np.zeros(5001, np.int64), np.zeros((5001, 50), np.uint8))
    open_, repeated = repeats.undecided(held)
    assert sorted(docs[open_]) == [0, 3] and len(repeated) == 4999


def test_quality_rules_keep_prose_and_reject_repetition_and_noise(spark):
    pick = random.Random(1)
    words = ["".join(pick.choices("etaoinshrdlucmfwypvb", k=pick.randint(2, 9))) for _ in range(3000)]
    noise = " ".join("".join(chr(pick.randint(33, 126)) for _ in range(20)) for _ in range(120))
    rows = [(1, " ".join(pick.choices(words, k=300))), (2, "buy now " * 200), (3, noise), (4, None), (5, "a b\na b\n\nc a b")]
    found = {r.doc_id: r for r in quality.quality_rules(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert [found[k].kept for k in range(1, 6)] == [True, False, False, False, False]
    assert (found[5].n_words, found[5].n_dup_lines, found[5].word_chars, found[4].n_words) == (7, 1, 7, 0)
    assert found[5].n_repeat_words == 0 and found[2].n_repeat_words == 400


def test_quality_rules_keep_real_prose_in_several_scripts(spark):
    """A licence, the opening of a novel and declarations of rights, against the same sentence over and over and marked-up words."""
    texts = [path.read_text("utf-8") for path in sorted(Path(__file__).with_name("texts").glob("*.txt"))]
    pick = random.Random(3)
    syllables = ["".join(pick.choices("etaoinshrdlu", k=pick.randint(2, 9))) for _ in range(900)]
    poor = [texts[-1][:90] * 40, " | ".join(syllables[:400]), " ".join(x + "$$$" for x in syllables)]
    rows = spark.createDataFrame(list(enumerate(texts + poor)), "doc_id long, text string")
    expected = [True] * len(texts) + [False] * len(poor)
    assert [r.kept for r in quality.quality_rules(rows).orderBy("doc_id").collect()] == expected
    assert quality.keep_quality(spark, rows, "").count() == len(texts) == 4
    assert quality.keep_quality(spark, rows.withColumn("doc_id", F.expr("nullif(doc_id, 0)")), "").count() == 3


def test_toxicity_finds_held_out_rows(spark):
    """Made-up insults mark the toxic rows."""
    pick = random.Random(2)
    words = ["".join(pick.choices("etaoinshrdlu", k=5)) for _ in range(80)]
    rows = [(k, " ".join([*pick.choices(words, k=30), *(pick.sample(["zonk", "blarg", "fleem"], 2) if k % 5 == 0 else [])]), int(k % 5 == 0)) for k in range(600)]
    table = spark.createDataFrame([*rows, (9999, None, None)], "doc_id long, text string, toxic int")
    machine = toxicity.learn(table.drop("toxic"), table.drop("text"), ~toxicity.held_out())
    found = {r.doc_id: r.predicted for r in toxicity.score_documents(table, machine).collect()}
    assert sum(found[k] == toxic for k, _, toxic in rows) >= 590 and found[9999] == 0


def test_neighbours_reach_the_true_ones(spark):
    random_ = np.random.default_rng(0)
    vectors = random_.normal(size=(700, 24))
    vectors[5] = vectors[0]
    rows = [(k, x.tolist()) for k, x in enumerate(vectors)] + [(1000, None), (1050, [0.0] * 24), (1100, [float("nan")] * 24)]
    found = neighbours.nearest_neighbours(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), F.col("vec_id") % 50 == 0).collect()
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    true = {(q, int(k)) for q in range(0, 700, 50) for k in [x for x in np.argsort(-unit @ unit[q]) if x != q][:5]}
    assert len({(r.query_id, r.vec_id) for r in found} & true) >= 0.9 * len(true) and len(found) == len(true)


def test_each_list_has_parts_for_its_own_size(spark):
    dealt = spark.range(1000).select(F.array(F.when(F.col("id") < 900, 0).otherwise(F.col("id") % 10 + 1)).alias("visited"))
    assert {r.list: r.parts for r in neighbours.list_parts(dealt, 100).collect()} == {0: 9, **{k: 1 for k in range(1, 11)}}


def test_neighbours_in_one_full_list(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "CANDIDATES_PER_TASK", 64)
    rows = [(k, [1.0, 2.0, 3.0] if k % 3 else [float(k), 1.0, -5.0]) for k in range(600)]
    found = neighbours.nearest_neighbours(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), F.col("vec_id") == 100).collect()
    assert sorted((r.rank, r.vec_id) for r in found) == [(1, 1), (2, 2), (3, 4), (4, 5), (5, 7)]


def test_training_order_is_a_permutation_that_can_be_resumed(docs, tmp_path):
    for size in (1, 2, 3, 100, 4097):
        assert sorted(training_order.permute(np.arange(size), size, 9)) == list(range(size))
    index = training_order.write_training_order(docs, str(tmp_path), tokenizer_file("byte_bpe_50k.json"), key=1, shards=4, tokens=64)
    rows = sorted(index.collect(), key=lambda r: r.slot)
    assert [r.slot for r in rows] == list(range(len(rows)))
    middle = rows[len(rows) // 2]
    read = [zlib.crc32(ids) for ids in training_order.read_from(str(tmp_path), middle.shard, middle.byte_offset, tokens=64)]
    assert read == [r.ids_crc32 for r in rows[middle.slot:]]


def test_main_text_leaves_out_what_stands_around_it(spark):
    page = (
        "<html><head><title>T</title></head><body><nav><a href='/'>home</a></nav><article><h1>Long story &amp; title</h1>"
        "<p>First  paragraph of the <b>story</b>, with several words.<p>Second paragraph goes on, and ends.</article><footer>&copy; all rights</footer>"
    )
    pages = spark.createDataFrame([(1, "u", page), (2, None, None), (3, "v", "<p")], "page_id long, url string, html string")
    found = {r.page_id: r.text for r in extract_main_text(pages, train(example_pages(150), steps=100)).collect()}
    assert found[1] == "Long story & title\nFirst paragraph of the story, with several words.\nSecond paragraph goes on, and ends."
    assert found[2] == ""


def test_empty_tables_give_empty_results(empty):
    path = tokenizer_file("byte_bpe_50k.json")
    for result in (
        token_counts.count_tokens(empty, path), packing.pack_texts(empty), token_codec.encode_documents(empty, path), quality.quality_rules(empty),
        similar_sets.similar_documents(empty), repeats.without_repeats(empty),
    ):
        assert result.count() == 0


def test_filters_keep_every_column(spark, docs):
    for kept in (quality.keep_quality(spark, docs, ""), similar_sets.keep_one_of_each(spark, docs, ""), repeats.cut_repeats(spark, docs, "")):
        assert kept.columns == docs.columns and kept.count() > 0


@pytest.mark.parametrize("broken", ["<a", "<a \"", "<!", "<p>x<b '", "'<a>\"", "<!--", "</script "])
def test_broken_markup_is_read_in_linear_time(broken):
    began = time.process_time()
    blocks(broken * (100_000 // len(broken)))
    assert time.process_time() - began < 1


def test_very_long_blank_runs_have_the_ids_of_their_pieces(spark):
    path = tokenizer_file("byte_bpe_multi_50k.tiktoken")
    vocabulary = read_vocabulary(None, path)
    coder = encoding(vocabulary)
    # the library itself reads runs of this length, and a longer one only adds equal tokens
    short, n = "one" + " " * 50_000 + "two\n" + "x" * 70_000, 2_000_000
    assert encode(coder, short).tolist() == coder.encode_ordinary(short)
    single, double = (coder.encode_ordinary("one" + " " * k + "two") for k in (40_000, 50_000))
    texts = ["one" + " " * n + "two", "\t\n" * n, None]
    rows = token_codec.decode_documents(token_codec.encode_documents(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), path), path)
    assert {r.doc_id: bytes(r.decoded).decode() for r in rows.collect()} == {k: t or "" for k, t in enumerate(texts)}
    per_blank = (len(double) - len(single)) / 10_000
    assert len(encode(coder, texts[0])) == round(len(double) + per_blank * (n - 50_000))


def test_ids_are_those_of_the_library(spark, docs):
    path = tokenizer_file("byte_bpe_multi_50k.tiktoken")
    coder = encoding(read_vocabulary(None, path))
    expected = {k: coder.encode_ordinary(text or "") for k, text, *_ in odd_rows()}
    got = {r.doc_id: np.frombuffer(r.token_ids, "<u4").tolist() for r in token_codec.encode_documents(docs, path).collect()}
    assert got == expected


def test_most_candidates_are_dropped_before_their_last_columns():
    random_ = np.random.default_rng(1)
    vectors = np.repeat(random_.normal(size=(40, 64)), 50, axis=0) + 0.7 * random_.normal(size=(2000, 64))
    vectors = random_.permutation(vectors / np.linalg.norm(vectors, axis=1, keepdims=True)) @ np.linalg.qr(random_.normal(size=(64, 64)))[0]
    kept = found = 0
    for query in vectors[:40]:
        left, reached = neighbours.scan(query, vectors, 6)
        found += len(set(left.tolist()) & set(np.argsort(-vectors @ query)[:6].tolist()))
        kept += reached
    assert found >= 0.9 * 40 * 6 and kept < 0.3 * 40 * len(vectors)
