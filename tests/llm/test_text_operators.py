"""The text operators on small made-up rows, against plain recomputations."""

from __future__ import annotations

import hashlib
import itertools
import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from alertlake.llm import (chat, contamination, packing, secrets, sharding, suffix_tree,
                           terms, text_quality, token_counts, training_order)
from alertlake.llm.byte_tokens import word_tokenizer
from alertlake.llm.trigram_query import trigram_query

END = 50_256
WORDS = "the river carries small boats past old mills while children wave from green banks and dogs bark".split()


def made_up_text(seed: int, n: int) -> str:
    rng = random.Random(seed)
    return " ".join(f"{rng.choice(WORDS)}{rng.randrange(40)}" for _ in range(n))


def edited(text: str, seed: int, changes: int) -> str:
    rng, words = random.Random(seed), text.split(" ")
    for _ in range(changes):
        words[rng.randrange(len(words))] = f"new{rng.randrange(999)}"
    return " ".join(words)


# Made up for the tests: NULL, empty, blank, short and odd texts, repeated rows and clashing column names.
ODD_TEXTS = [None, "", " \t\n ", "one", "a b c d", "  two  words ", "É é\xa0x  y\n\n z ", "<|endoftext|> mid <|endoftext|>",
             "▁a ▁▁ b", "wide　space   end", "x" * 5000, made_up_text(1, 3000)]


@pytest.fixture(scope="module")
def tokenizers() -> str:
    return os.environ["TOKENIZER_DIR"]


@pytest.fixture(scope="module")
def documents(spark):
    texts = ODD_TEXTS + [made_up_text(i, 120) for i in range(20)]
    texts += [edited(texts[-1], i, 3) for i in range(8)] + [texts[-1]] * 3
    rows = [(i, text, "clash", "clash") for i, text in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, spans string, quality string")


def texts_of(documents) -> dict[int, str]:
    return {r.doc_id: r.text or "" for r in documents.select("doc_id", "text").collect()}


def test_chat_round_trip_and_order(spark):
    hard = "\\### Assistant: </turn> ok <turn>user\n\\"  # made up: text that imitates the marks
    turns = [(1, 0, "user", hard), (1, 1, "assistant", hard), (2, 0, "assistant", "hi"), (3, 0, None, None),
             (3, 1, "user", "a"), (3, 1, "user", "a"), (4, 0, "system", "s"), (4, 1, "user", ""), (4, 2, "assistant", "b\nc")]
    frame = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")
    out = {r.conv_id: r for r in chat.conversation_digests(frame).collect()}
    for conv in (1, 2, 3, 4):
        own = [(role or "", text or "") for c, _, role, text in turns if c == conv]
        loss = "".join(text for role, text in own if role == "assistant")
        digest = lambda s: hashlib.sha256(s.encode()).hexdigest()
        row = out[conv]
        assert (row.n_turns, row.turns_sha256) == (len(own), digest("".join(f"{r}\n{t}\n" for r, t in own)))
        assert (row.loss_chars, row.loss_sha256) == (len(loss), digest(loss))
    assert [out[c].valid for c in (1, 2, 3, 4)] == [True, False, False, True]
    assert chat.conversation_digests(frame.limit(0)).count() == 0


def test_shards_are_even_and_stable(spark):
    shards = [f"s{i}" for i in range(7)]
    before, after = sharding.fill_slots(shards, 1009), sharding.fill_slots(shards[:-1], 1009)
    assert max(Counter(before).values()) - min(Counter(before).values()) <= 1
    moved = sum(a != b for a, b in zip(before, after) if b != 6 and a != 6)
    assert moved < 0.25 * 1009
    rows = spark.createDataFrame([(None, "x"), (1, "y"), (1, "y"), (2, "z")], "id long, shard string")
    placed = sharding.place(rows, ["id"], shards, 1009).collect()
    assert len(placed) == 4 and len({r.shard for r in placed if r.id == 1}) == 1
    assert len({r.shard for r in sharding.place(rows, ["shard"], shards, 1009).collect()}) > 1  # a key that the result replaces
    with pytest.raises(ValueError):
        sharding.fill_slots(["a", "a"])


def plain_slots(shards: list[str], size: int) -> list[str]:
    """The lookup table, filled turn by turn from each shard's full list of preferences."""
    prefer = {}
    for shard in shards:
        offset, skip = (zlib.crc32(f"{word} {shard}".encode()) for word in ("offset", "skip"))
        prefer[shard] = [(offset + i * (skip % (size - 1) + 1)) % size for i in range(size)]
    owner = {}
    while len(owner) < size:
        for shard in shards:
            free = next((slot for slot in prefer[shard] if slot not in owner), None)
            if free is not None:
                owner[free] = shard
    return [owner[slot] for slot in range(size)]


def test_whole_rows_are_written_by_shard(spark, documents, tmp_path):
    shards = [f"s{i}" for i in range(5)]
    assert [shards[i] for i in sharding.fill_slots(shards, 101)] == plain_slots(shards, 101)
    sharding.write_shards(sharding.place(documents, ["doc_id"], shards, 101), str(tmp_path / "out"))
    back = spark.read.parquet(str(tmp_path / "out"))
    assert sorted(map(tuple, back.select(*documents.columns).collect()), key=repr) == sorted(map(tuple, documents.collect()), key=repr)
    assert all(plain_slots(shards, 101)[r.slot] == r.shard for r in back.collect())


def test_word_tokenizer_equals_the_whole_text(tokenizers):
    from tokenizers import Tokenizer

    whole = Tokenizer.from_file(f"{tokenizers}/byte_bpe_50k.json")
    rng = random.Random(5)
    parts = [" ", "  ", "\n", "\t", "\xa0", " ", "\x85", "'s", "a", "é", "12", "!", "<|endoftext|>", "中", "à", "　"]
    texts = ODD_TEXTS + ["".join(rng.choices(parts, k=rng.randrange(12))) for _ in range(3000)]
    ids, at = word_tokenizer(f"{tokenizers}/byte_bpe_50k.tiktoken", END).encode(pa.array(texts))
    for i, encoding in enumerate(whole.encode_batch([t or "" for t in texts], add_special_tokens=False)):
        assert ids[at[i]:at[i + 1]].tolist() == encoding.ids, repr(texts[i])


def test_packing_restores_every_document(documents, tokenizers):
    path = f"{tokenizers}/byte_bpe_50k.tiktoken"
    limits = packing.Limits(tokens=64, segments=3, loss_tokens=64)
    pieces = packing.pack(documents, path, END, end_id=0, limits=limits).collect()
    encode = word_tokenizer(path, END).encode
    for doc_id, text in texts_of(documents).items():
        own = sorted((p for p in pieces if p.doc_id == doc_id), key=lambda p: p.start)
        ids = np.concatenate([np.frombuffer(p.ids, "<u4") for p in own])
        assert ids.tolist() == [*encode(pa.array([text]))[0].tolist(), 0]
        assert [p.start for p in own] == np.cumsum([0, *(p.length for p in own)])[:-1].tolist()
    for sequence in {p.sequence_id for p in pieces}:
        own = sorted((p for p in pieces if p.sequence_id == sequence), key=lambda p: p.offset)
        assert [p.offset for p in own] == np.cumsum([0, *(p.length for p in own)])[:-1].tolist()
        assert sum(p.length for p in own) <= 64 and len(own) <= 3


def test_packing_of_whole_examples_keeps_all_limits(spark, tokenizers):
    rows = spark.createDataFrame([(i, made_up_text(i, 3), made_up_text(i + 99, 4)) for i in range(60)], "id long, ask string, text string")
    limits = packing.Limits(tokens=200, segments=5, loss_tokens=60)
    pieces = packing.pack(rows, f"{tokenizers}/byte_bpe_50k.tiktoken", END, limits=limits, cut=False,
                          id_column="id", prompt_column="ask").collect()
    assert sorted(p.id for p in pieces) == list(range(60))
    for sequence in {p.sequence_id for p in pieces}:
        own = [p for p in pieces if p.sequence_id == sequence]
        assert sum(p.length for p in own) <= 200 and len(own) <= 5 and sum(p.loss_tokens for p in own) <= 60


def test_training_files_hold_all_tokens_in_order(spark, documents, tokenizers, tmp_path):
    path = f"{tokenizers}/byte_bpe_50k.tiktoken"
    folder, length = f"file://{tmp_path}/files", 32
    ordered = training_order.sequences(documents.repartition(3, "doc_id"), path, END, length, key=3)
    index = sorted(training_order.write_shards(ordered, folder, 4).collect(), key=lambda r: r.slot)
    assert [r.slot for r in index] == list(range(len(index)))
    stored = Counter()
    for row in index:
        tokens = training_order.read_records(folder, row.shard, row.record, 1, length)[0]
        stored.update(tokens[:row.n_tokens].tolist())
    ids, _ = word_tokenizer(path, END).encode(pa.array(list(texts_of(documents).values())))
    assert stored == Counter(ids.tolist()) + Counter({END: documents.count()})
    assert {d for r in index for d in r.doc_ids} == set(texts_of(documents))


def test_sequences_are_stored_in_the_permuted_order(spark, documents, tokenizers, tmp_path):
    path, length, key = f"{tokenizers}/byte_bpe_50k.tiktoken", 32, 5
    rows = documents.coalesce(1)
    index = training_order.write_shards(training_order.sequences(rows, path, END, length, key), f"file://{tmp_path}/files", 3)
    stored = [training_order.read_records(f"file://{tmp_path}/files", r.shard, r.record, 1, length)[0].tolist()
              for r in sorted(index.collect(), key=lambda r: r.slot)]
    ids, at = word_tokenizer(path, END).encode(pa.array([r.text for r in rows.select("text").collect()]))
    tokens = [t for i in range(len(at) - 1) for t in (*ids[at[i]:at[i + 1]].tolist(), END)]
    tokens += [END] * (-len(tokens) % length)
    plain = [tokens[i:i + length] for i in range(0, len(tokens), length)]
    places = training_order.permute(np.arange(len(plain)), training_order.PARTITIONS * training_order.PER_PARTITION, key)
    assert stored == [plain[i] for i in np.argsort(places)]
    with pytest.raises(ValueError):
        training_order.permute(np.array([9]), 9, key)


@pytest.mark.parametrize("size", [1, 2, 7, 64, 1000])
def test_permutation_is_one_to_one(size):
    assert sorted(training_order.permute(np.arange(size), size, key=9).tolist()) == list(range(size))


def test_token_counts_equal_the_library(documents, tokenizers):
    from sentencepiece import SentencePieceProcessor

    model = f"{tokenizers}/piece_bpe_32k.model"
    encode = SentencePieceProcessor(model_file=model).encode
    texts = texts_of(documents)
    for row in token_counts.token_counts(documents, model, limit=50).collect():
        n = len(encode(texts[row.doc_id]))
        assert (row.n_tokens, row.n_bytes, row.over_limit) == (n, len(texts[row.doc_id].encode()), n > 50)


def test_scores_beat_single_words_on_unseen_text(documents):
    learnt = F.col("doc_id") % 5 != 0
    training = documents.where(learnt)
    out = {r.doc_id: r for r in suffix_tree.score_documents(documents, learnt).collect()}
    counts = Counter(w for i, t in texts_of(training).items() for w in suffix_tree.words(t))
    total = sum(counts.values()) + len(counts) + 1
    for doc_id, text in texts_of(documents).items():
        base = sum(np.log10((counts[w] + 1) / total) for w in suffix_tree.words(text))
        assert out[doc_id].base_score == pytest.approx(base)
        assert out[doc_id].n_known == sum(w in counts for w in suffix_tree.words(text))
        assert out[doc_id].train_tokens == sum(counts.values())
    # Odd texts are made of bytes that the others lack, which a true probability makes dear.
    unseen = [out[i] for i in out if i % 5 == 0 and i >= len(ODD_TEXTS)]
    assert sum(r.score for r in unseen) > sum(r.base_score for r in unseen)
    nothing = suffix_tree.score_documents(documents, F.lit(None).cast("boolean")).collect()
    assert all(r.score == pytest.approx(-sum(len(w) + 1 for w in suffix_tree.words(texts_of(documents)[r.doc_id])[:-1]) * np.log10(256)
                                        - np.log10(256)) for r in nothing)
    assert suffix_tree.score_documents(documents.limit(0), learnt).count() == 0


def plain_tree(texts: list[str]):
    """A suffix tree as nested counts: the probability of a byte after all bytes before it."""
    counts: dict[bytes, Counter] = {}

    def contexts(text):
        row = suffix_tree.START + b" ".join(suffix_tree.words(text))
        for i in range(len(suffix_tree.START), len(row)):
            space = row.rfind(b" ", 0, i)
            # Contexts end at the space before the word, or two bytes further back for its first three bytes.
            reach = space - 2 if i <= space + suffix_tree.HEAD else space
            yield row[max(reach, i - suffix_tree.DEPTH):i], row[i]

    for text in texts:
        for context, byte in contexts(text):
            for at in range(len(context) + 1):
                counts.setdefault(context[at:], Counter())[byte] += 1

    def differs(context):
        own, shorter = counts[context], counts[context[1:]]
        gain = sum(n * np.log(n / own.total() / (shorter[b] / shorter.total())) for b, n in own.items())
        return own.total() >= suffix_tree.LEAST_COUNT and gain >= suffix_tree.LEAST_GAIN

    stays = {context[at:] for context in counts if len(context) < 2 or differs(context) for at in range(len(context) + 1)}

    def probability(context, byte):
        p = 1 / 256
        for at in range(len(context), -1, -1):
            if context[at:] in stays:
                own = counts[context[at:]]
                p = (own[byte] + len(own) * p) / (own.total() + len(own))
        return p

    return lambda text: sum(np.log10(probability(*step)) for step in contexts(text))


def test_scores_equal_a_plain_suffix_tree(spark, monkeypatch):
    rng = random.Random(12)
    texts = [" ".join("".join(rng.choices("abé", (6, 3, 1), k=rng.randrange(1, 9))) for _ in range(rng.randrange(40))) for _ in range(60)]
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string")
    want = plain_tree(texts[:40])
    for frequent in (suffix_tree.FREQUENT_WINDOWS, 0):
        monkeypatch.setattr(suffix_tree, "FREQUENT_WINDOWS", frequent)
        monkeypatch.setattr(terms, "FREQUENT_TERMS", frequent)
        for row in suffix_tree.score_documents(docs, F.col("doc_id") < 40).collect():
            assert row.score == pytest.approx(want(texts[row.doc_id])), texts[row.doc_id]


def test_all_texts_together_have_a_probability_of_one_at_most(spark):
    known = ["a", "a a", "b", "a b", "ab"] * 20
    short = [" ".join(words) for n in range(4) for words in itertools.product(("a", "b", "ab", "ba", "aa", "bb", "c"), repeat=n)]
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(known + short)], "doc_id long, text string")
    scores = suffix_tree.score_documents(docs, F.col("doc_id") < len(known)).where(F.col("doc_id") >= len(known))
    assert 0.5 < scores.agg(F.sum(F.pow(F.lit(10.0), "score"))).first()[0] <= 1


def test_benchmark_passages_are_found_with_edits(spark):
    item = made_up_text(500, 40)
    rows = [(1, f"{made_up_text(2, 80)}\n{item.upper()}! {made_up_text(3, 60)}"), (2, made_up_text(4, 200)),
            (3, made_up_text(5, 50) + " " + item.replace("river", "rivr").replace("boats", "boots")), (4, None), (5, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    bench = spark.createDataFrame([(9, item), (8, None), (7, ""), (6, "ab")], "item_id long, text string")
    found = contamination.benchmark_matches(docs, bench).collect()
    assert {(r.doc_id, r.item_id) for r in found} == {(1, 9), (3, 9)}
    in_blocks = contamination.benchmark_matches(docs, bench, contamination.Matching(block_chars=1)).collect()
    assert sorted(in_blocks) == sorted(found)
    assert contamination.benchmark_matches(docs, bench.limit(0)).count() == 0


def test_passages_are_found_wherever_they_begin(spark):
    item = contamination.normalized([made_up_text(600, 60)])[0][:-1]
    item = "".join(chr(c or 32) for c in item.tolist())
    starts = [s for s in range(0, len(item) - 92, 7) if " " not in (item[s], item[s + 91])]
    rows = [(s, f"{made_up_text(s, 30)} # {item[s:s + 92]} # {made_up_text(s + 1, 30)}") for s in starts]
    rows += [(-1, f"{made_up_text(7, 30)} # {item[40:100]}"), (-2, f"{item[100:160]} # {made_up_text(8, 30)}")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").coalesce(1)
    found = contamination.benchmark_matches(docs, spark.createDataFrame([(1, item)], "item_id long, text string")).collect()
    assert len(starts) > 20 and {r.doc_id for r in found} == set(starts)
    assert all((r.windows, r.edits) == (1, 0) for r in found)


def fewest_edits(item: list[int], text: list[int]) -> int:
    """The edits that turn ``item`` into the part of ``text`` closest to it."""
    cost = [0] * (len(text) + 1)
    for i, x in enumerate(item, 1):
        last, cost = cost, [i]
        for j, y in enumerate(text, 1):
            cost.append(min(last[j - 1] + (x != y), last[j] + 1, cost[-1] + 1))
    return min(cost)


@pytest.mark.parametrize("pairs", [2_000_000, 40])
def test_matches_equal_a_plain_edit_distance_search(spark, monkeypatch, pairs):
    monkeypatch.setattr(contamination, "PAIRS", pairs)
    rng = random.Random(21)
    letters = lambda n, among: "".join(rng.choices(among, k=n))
    items = [letters(n, "abcdefgh ") for n in range(1, 41) for _ in range(3)] + ["a" * 34, "ab" * 12]
    texts = [letters(200, "abcdefgh ") for _ in range(6)] + ["a" * 150, "ab" * 60, ""]
    for item in items[20:]:
        copy = list(item)
        for _ in range(rng.randrange(len(item) // 8 + 1)):
            copy[rng.randrange(len(copy))] = rng.choice(["", "z", "ab"])
        texts.append(letters(30, "efgh ") + "".join(copy) + letters(30, "efgh "))
    chars = lambda text: np.trim_zeros(contamination.normalized([text])[0]).tolist()
    known, searched = [chars(item) for item in items], [chars(text) for text in texts]
    want = {(d, i) for i, item in enumerate(known) if item for d, text in enumerate(searched)
            if len(item) <= len(text) + len(item) // 10 and fewest_edits(item, text) <= len(item) // 10}
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").coalesce(2)
    bench = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    assert {(r.doc_id, r.item_id) for r in contamination.benchmark_matches(docs, bench).collect()} == want


def test_repetitive_texts_need_bounded_memory():
    item, text = (contamination.normalized(["0" * n])[0][:-1] for n in (200, 300_000))
    block = contamination.Benchmark([(1, item)], contamination.Matching())
    parts = [len(place) for place, _ in block.regions(text)]
    assert len(parts) > 10 and max(parts) < contamination.PAIRS


# Credentials made up for the test.
SECRET_TEXTS = ["password = hunter2x and Token:'abc' then api_key=\"Zz9/+_.=-\"", "secret=token: abcdefgh", "AKIA" + "B" * 16 + "c AKIAshort",
                "é " + "0123456789abcdef" * 2 + " end", "ghp_" + "a1B2" * 9, None, "", "nothing here"]


def test_secrets_equal_a_full_search(spark):
    docs = spark.createDataFrame([(i, t, "old") for i, t in enumerate(SECRET_TEXTS)] + [(None, SECRET_TEXTS[0], "old")],
                                 "doc_id long, text string, spans string")
    out = secrets.find_secrets(docs)
    for row in out.withColumn("clean", secrets.redact(F.col("text"), F.col("spans"))).collect():
        want = [(m.start(), order, rule.kind, m.end()) for order, rule in enumerate(secrets.RULES)
                for m in re.finditer(rule.pattern, row.text or "") if len(m[rule.group]) >= rule.least]
        assert [tuple(s) for s in row.spans] == sorted(want)
        assert (row.clean == row.text) == (not want)
        assert all((row.text or "")[a:b] not in row.clean for a, _, _, b in want)


def test_the_whole_private_key_is_redacted(spark):
    # Keys made up for the test: random letters between the marks of a key.
    rng = random.Random(4)
    lines = ["".join(rng.choices("ABCDEFGHabcdefgh0123456789+/", k=64)) for _ in range(3000)] + ["Zz9+/w=="]
    begin, end = "-----BEGIN RSA PRIVATE KEY-----", "-----END RSA PRIVATE KEY-----"
    head = "Proc-Type: 4,ENCRYPTED\nDEK-Info: AES-128-CBC,0A1B\n"
    texts = {"\n".join(["see", begin, *lines, end, "after - all"]): "see\n[private_key]\nafter - all",
             "\n".join(["see", begin, *lines, "after all"]): "see\n[private_key]\nafter all",
             "\n".join(["see", begin, head, *lines[-9:], end]): "see\n[private_key]",
             "\n".join(["see", begin, head, *lines[-9:]]): "see\n[private_key]",
             '{"key": "' + "\\n".join([begin, *lines[-9:], end]) + '\\n"}': '{"key": "[private_key]\\n"}',
             '{"key": "' + "\\n".join([begin, *lines[-9:]]) + '"}': '{"key": "[private_key]"}',
             f"{begin} {' '.join(lines[-9:])} {end} {begin}\n{lines[0]}\n\nword - word": "[private_key] [private_key]\n\nword - word",
             f"{begin}\nis how a key starts" + " - so" * 50_000: "[private_key]\nis how a key starts" + " - so" * 50_000}
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = secrets.find_secrets(docs)
    clean = {r.doc_id: r.clean for r in found.select("doc_id", secrets.redact(F.col("text"), F.col("spans")).alias("clean")).collect()}
    for i, want in enumerate(texts.values()):
        assert clean[i] == want, (i, clean[i][:200])


def test_trigram_queries():
    assert trigram_query("abcd|xyz") == [frozenset({"abc", "bcd"}), frozenset({"xyz"})]
    assert trigram_query("colou?r[0-9]+") == [frozenset({"col", "olo", "lor"}), frozenset({"col", "olo", "lou", "our"})]
    assert trigram_query("[0-9]+") == trigram_query("ab") == trigram_query("(abc)?x") == []


def test_quality_statistics_equal_plain_counts(spark, documents):
    junk = " ".join(f"{w}***" for w in made_up_text(8, 100).split())  # deliberately corrupted
    lines = "same line here\n" * 4 + made_up_text(9, 60) + "\n\n \n" + "a b c a b c a b c"
    docs = documents.select("doc_id", "text").union(spark.createDataFrame([(900, junk), (901, lines)], "doc_id long, text string"))
    out = {r.doc_id: r.quality for r in text_quality.judge(docs, documents.where("doc_id > 11").select("doc_id")).collect()}
    for doc_id, text in texts_of(docs).items():
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        seen = Counter(zip(words, words[1:], words[2:]))
        repeated = {i + k for i in range(len(words) - 2) for k in range(3) if seen[tuple(words[i:i + 3])] > 1}
        filled = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
        q = out[doc_id]
        assert (q.n_words, q.word_chars, q.n_symbols, q.n_dup_lines, q.n_repeat_words) == (
            len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), len(filled) - len(set(filled)), len(repeated))
        assert q.base_failed == (len(words) < 50 or 100 * len(repeated) > 50 * len(words))
    assert out[15].kept and not out[900].kept and not out[900].base_failed
    assert text_quality.judge(docs.limit(0), documents.select("doc_id").limit(0)).count() == 0


def test_pipeline_stages(spark, data_dir):
    import corpus_pipeline

    folder = str(data_dir / "sf0.001")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    sizes = [docs.count()]
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, folder)
        assert kept.columns == docs.columns
        docs = spark.createDataFrame(kept.collect(), docs.schema)
        sizes.append(docs.count())
    assert sizes == sorted(sizes, reverse=True) and sizes[-1] > 0.5 * sizes[0]
    pieces = corpus_pipeline.STAGES[-1][1](spark, docs, folder)
    assert {r.doc_id for r in pieces.collect()} == {r.doc_id for r in docs.collect()}


def test_pipeline_keeps_rows_and_columns_whole(spark, data_dir):
    import corpus_pipeline

    folder = str(data_dir / "sf0.001")
    good = [r.text for r in spark.read.parquet(f"{folder}/documents.parquet").where("lang = 'en' AND n_chars > 900").orderBy("doc_id").limit(12).collect()]
    secret = " password=hunter22x"  # made up for the test
    rows = [(1, good[0], "q", "s", "x"), (1, good[0], "q", "s", "x"), (2, good[1] + secret, "q2", "s2", "y"), (2, good[2], "q3", "s3", "z"),
            (None, good[3], None, None, None), (5, None, "q", "s", "t"), (6, "", "q", "s", "t")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, quality string, spans string, `rest.doc` string")
    quality, copies, leaks, secrets_, packing_ = (stage for _, stage in corpus_pipeline.STAGES)
    plain = lambda df: sorted(map(tuple, df.collect()), key=repr)
    ordered = sorted(rows, key=repr)
    kept = plain(quality(spark, docs, folder))
    assert kept and all(row in ordered and row[1] for row in kept)
    assert plain(copies(spark, docs, folder)) == sorted([rows[0], *rows[2:]], key=repr)
    clean = plain(secrets_(spark, docs, folder))
    assert [row[2:] for row in clean] == [row[2:] for row in ordered] and not any("hunter22x" in (row[1] or "") for row in clean)
    assert set(plain(leaks(spark, docs, folder))) <= set(ordered) and rows[5] in plain(leaks(spark, docs, folder))
    assert packing_(spark, docs, folder).select("doc_id").distinct().count() == 5
    for stage in (quality, copies, leaks, secrets_):
        empty = stage(spark, docs.limit(0), folder)
        assert empty.count() == 0 and empty.columns == docs.columns
