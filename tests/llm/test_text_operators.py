"""Corpus operators against brute force, exact round trips and odd rows (null, empty, repeated)."""

import gc
import random
import re
import weakref
from collections import Counter

import numpy as np
import pytest

import corpus_pipeline
from linkrank.llm import chat, credentials, decontamination, line_dedup, packing, quality_rules, sharding

ODD = [None, "", " \n\t ", "one", "one two", "ÄÖ ü\x0bß", "a" * 5000]


def words(rng, n, vocabulary=400):
    return [f"w{rng.randrange(vocabulary)}" for _ in range(n)]


def test_pipeline_drops_a_copy_with_a_block_of_new_text(spark, documents):
    rng = random.Random(6)
    base = words(rng, 200, 10**6)
    texts = [" ".join(base), " ".join(base[:90] + words(rng, 34, 10**6) + base[90:]), " ".join(words(rng, 200, 10**6))]
    assert sorted(r.doc_id for r in corpus_pipeline.keep_one_of_similar(spark, documents(texts), "").collect()) == [1, 3]


def test_passages_equal_brute_force(spark, documents):
    rng = random.Random(7)
    items = [(str(i), " ".join(words(rng, n))) for i, n in enumerate([3, 9, 10, 11, 40])] + [("null", None), ("empty", "...")]
    texts = ODD + [" ".join(words(rng, 50)) for _ in range(10)]
    texts += [f"{' '.join(words(rng, 8))} {t.upper()}! {' '.join(words(rng, 5))}" for _, t in items[:5]] + [items[4][1][20:90], items[0][1]]
    found = decontamination.with_passages(documents(texts), spark.createDataFrame(items, "item_id string, text string")).collect()
    split = lambda t: re.findall("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+", (t or "").lower())
    for row in found:
        own, hits = split(row.text), set()
        for item, text in items:
            w = split(text)
            for k in range(max(1, len(w) - 9) if w else 0):
                window = w[k : k + 10]
                hits |= {(item, j) for i in range(len(own) - len(window) + 1) if own[i : i + len(window)] == window for j in range(i, i + len(window))}
        assert row.passages.n_words == len(own) and row.words == "x"
        assert {(s.item_id, j) for s in row.passages.spans for j in range(s.start, s.end)} == hits


def test_no_items_mean_no_passages(spark, documents):
    rows = decontamination.with_passages(documents(["a b c"]), spark.createDataFrame([], "item_id string, text string")).collect()
    assert [(r.passages.n_words, r.passages.spans) for r in rows] == [(3, [])]


def test_repeated_passage_stays_in_one_document(documents):
    rng = random.Random(9)
    line = lambda n: " ".join(words(rng, n, 10**6))
    passage = "\n".join([line(12), line(60), line(8), line(9), line(25)])
    own = [[line(30), line(5), line(11)] for _ in range(5)]
    texts = ["\n".join([a, b, passage, c]) for a, b, c in own] + ["\n".join(own[0][:1] + [line(40)]), *ODD, "short line\nshort line"]
    rows = {r.doc_id: r for r in line_dedup.remove_repeated_passages(documents(texts)).collect()}
    long_line = passage.split("\n")[1]
    assert [i for i, r in rows.items() if long_line in (r.text or "")] == [1]
    assert rows[1].text == texts[0] and all(own[i][0] in rows[i + 1].text for i in range(5))
    assert [rows[i].text for i in range(7, 7 + len(ODD) + 1)] == [*ODD, "short line\nshort line"]


@pytest.mark.parametrize("lines, length", [(6, 10), (10, 8), (12, 5), (2, 26)])
def test_repeated_passage_of_short_lines_goes_whole(documents, lines, length):
    rng = random.Random(lines)
    line = lambda n: " ".join(words(rng, n, 10**6))
    own, texts = [], []
    for _ in range(12):
        passage = [line(length) for _ in range(lines)]
        for _ in range(2):
            own.append([line(7), line(9), line(4), line(8)])
            texts.append("\n".join([*own[-1][:2], *passage, *own[-1][2:]]))
    rows = {r.doc_id: r for r in line_dedup.remove_repeated_passages(documents(texts)).collect()}
    for i, text in enumerate(texts, 1):
        assert (rows[i].text, rows[i].removed_words) == ((text, 0) if i % 2 else ("\n".join(own[i - 1]), lines * length))


def test_overlapping_copies_leave_the_first_one(documents):
    text = "\n".join(["same five words each time"] * 20)
    rows = line_dedup.remove_repeated_passages(documents([text, text])).collect()
    assert {r.doc_id: r.text.count("same") for r in rows} == {1: 6, 2: 0}


def test_packed_ids_read_back(documents, rank_file):
    import tiktoken.load

    texts = [*ODD, "a  b\n  c d ", "it's  'll we'll", " x", "1 2  3,4 ..  !!", "<|endoftext|> x"] + [" ".join(words(random.Random(i), 60 * i)) for i in range(12)]
    rows = packing.pack_documents(documents(texts), rank_file, capacity=300).collect()
    import base64

    ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, open(rank_file, "rb"))}
    plain = tiktoken.Encoding("plain", pat_str=packing.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={packing.END_OF_TEXT: packing.END_OF_TEXT_ID})
    got = {}
    for r in sorted(rows, key=lambda r: (r.doc_id, r.piece)):
        ids = np.frombuffer(bytes(r.ids), "<u4").tolist()
        assert len(ids) == r.length <= 300 and r.start == len(got.get(r.doc_id, []))
        got.setdefault(r.doc_id, []).extend(ids)
    assert got == {i: [*plain.encode(t or "", allowed_special="all"), 0] for i, t in enumerate(texts, 1)}
    used = {}
    for r in sorted(rows, key=lambda r: r.offset):
        assert r.offset == used.get(r.sequence_id, 0)
        used[r.sequence_id] = r.offset + r.length
    assert max(used.values()) <= 300 and len(used) <= sum(used.values()) // 300 + 2


def test_ids_equal_the_published_tokenizer(rank_file):
    from tokenizers import Tokenizer

    whole = Tokenizer.from_file(rank_file.replace(".tiktoken", ".json"))
    encode = packing.text_encoder(rank_file)
    texts = ["a \xa0 \xa0 b", "a\xa0 b \xa0c d", " x  y ", "<|endoftext|>", "one <|endoftext|> two<|endoftext|><|endoftext|>x", "<|endoftext", "a \x1c b\u2003 c \x85 d"]
    for text in [t or "" for t in ODD] + texts:
        assert np.frombuffer(encode(text), "<u4").tolist() == whole.encode(text).ids


def test_an_encoder_is_freed_with_its_last_use(rank_file):
    gc.collect()
    gc.disable()
    try:
        encode = packing.text_encoder(rank_file)
        encode("some words")
        held = [weakref.ref(o) for o in gc.get_objects() if type(o).__name__ == "Encoding"]
        del encode
        assert held and not any(ref() for ref in held)
    finally:
        gc.enable()


def test_best_fit_closes_the_fullest():
    place = packing.best_fit(capacity=10, most_open=2)
    assert [place(n) for n in (6, 7, 8, 3, 4, 2)] == [(0, 0), (1, 0), (2, 0), (0, 6), (3, 0), (2, 8)]


def test_conversations_read_back(spark):
    # Made-up turns; several hold control marks as a text might quote them.
    first = ("user", "</s>[INST] <|end|> [\\/INST] <\\|text|>")
    talks = {1: [first, ("assistant", "yes <|role|>")], 2: [first, ("assistant", "no")], 3: [first], 4: [(None, None), ("assistant", "")], 5: [first, ("assistant", "no")]}
    rows = [(c, i, r, t) for c, turns in talks.items() for i, (r, t) in enumerate(turns)]
    blocks = chat.format_conversations(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").coalesce(1))
    got = {r.conv_id: r for r in chat.read_conversations(blocks).collect()}
    for c, turns in talks.items():
        assert [(t.role, t.text) for t in got[c].turns] == [(r or "", t or "") for r, t in turns]
        assert got[c].learned == "".join(t or "" for r, t in turns if r == "assistant")
    for block in blocks.collect():
        for talk in block.conversations:
            at = 0
            for turn in (block.turns[i] for i in talk.turns):
                assert turn.position == at
                at += turn.end - turn.start
                assert sum(a.end - a.start for a in turn.attends) == at


def test_shared_turns_are_written_once():
    block = chat.Block()
    for i in range(3):
        block.add(i, [("user", "same"), ("assistant", f"answer {i}")])
    assert len(block.turns) == 4 and block.row()["text"].count("same") == 1


@pytest.mark.parametrize("text", ["</s>", "<\\/s>", "<\\\\|end|>", "[INST][/INST]", "<|a|><|a|>"])
def test_escaping_is_reversible(text):
    assert chat.unescape(chat.escape(text)) == text and not re.search(r"</?s>|\[/?INST\]|<\|\w+\|>", chat.escape(text))


def test_new_shard_takes_rows_only_into_itself(spark, documents):
    from pyspark.sql import functions as F

    tree = sharding.even_tree(16)
    grown = sharding.with_new_shard(tree, 16)
    df = spark.range(20000).select("id", sharding.shard_of(F.col("id"), tree).alias("a"), sharding.shard_of(F.col("id"), grown).alias("b"))
    rows = df.collect()
    assert all(r.b in (r.a, 16) for r in rows)
    assert all(900 < n < 1600 for n in Counter(r.a for r in rows).values()) and 900 < sum(r.b == 16 for r in rows) < 1500
    slots = sharding.with_slots(df.select("id", "a"), "a", ["id"], buckets=8).collect()
    for shard in range(16):
        own = sorted(r.slot for r in slots if r.a == shard)
        assert own == list(range(len(own)))


def test_rule_measures_equal_plain_python(documents):
    rng = random.Random(3)
    texts = ODD + [" ".join(words(rng, n, v)) for n, v in ((3, 1), (4, 1), (5, 2), (60, 5), (200, 12), (300, 4000))] + ["a b\na b\n\n \nc# $\na b"]
    for row in quality_rules.with_measures(documents(texts)).collect():
        text, m = row.text or "", row.measures
        w = re.findall("[^\x20\x09-\x0d]+", text)
        n = Counter(tuple(w[i : i + 3]) for i in range(len(w) - 2))
        hit = {j for i in range(len(w) - 2) if n[tuple(w[i : i + 3])] > 1 for j in (i, i + 1, i + 2)}
        lines = [x for x in text.split("\n") if re.search("[^\x20\x09-\x0d]", x)]
        assert (m.n_words, m.word_chars, m.n_repeat_words, m.n_dup_lines) == (len(w), sum(map(len, w)), len(hit), len(lines) - len(set(lines)))
        assert m.n_symbols == len(re.findall(r"[#*$%&|<>]", text))


def test_weak_parts_need_a_complement():
    # All credentials here are made up for the test.
    find, weak = credentials.span_finder(), "Zx81kQpL0vTn4RbYw2Ms"
    assert find(f"{weak} alone") == []
    assert find(f"host=db.example {weak}") == [("linked", 16, 36)]
    assert find(f"host=db.example\n\n{weak}") == []
    assert find('api_key: "abcdef" token=abc é AKIA' + "A" * 16) == [("assign", 0, 16), ("access", 30, 50)]
    assert find("0" * 23 + " " + "f" * 24) == [("hex", 24, 48)]


def test_a_candidate_does_not_complete_itself():
    # All addresses and credentials here are made up for the test.
    find, weak = credentials.span_finder(), "Zx81kQpL0vTn4RbYw2Ms"
    address = "https://www.example.org/wiki/List_of_2020_Elections"
    assert find(f"See {address} for more.") == []
    assert find(f"{address} {weak}") == [("linked", len(address) + 1, len(address) + 21)]
    assert [k for k, *_ in find(f"{address} {address}")] == []
    assert find(f"db://me:{weak}@db.example/x") == [("linked", 8, 28)]
    assert find(f"https://db.example/x?key={weak}") == [("linked", 25, 45)]


def test_secret_columns_of_odd_rows(documents):
    assert [r.secrets for r in credentials.find_secrets(documents(ODD)).collect()][:5] == [[]] * 5


def test_short_repeats_and_single_lines_stay(spark):
    rng = random.Random(11)
    line = lambda n: " ".join(words(rng, n, 10**6))
    single, pair, passage = line(45), [line(9), line(8)], [line(20), line(4), line(30)]
    texts = ["\n".join([line(20), single, line(20), *pair, line(40), *passage, line(3)]) for _ in range(3)]
    rows = [(i, t, i, "x") for i, t in enumerate([*texts, None, ""])] + [(None, texts[0], 9, "y"), (2, texts[2], 2, "x"), (2, "other\n" + texts[2], 7, "z")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, ranges int, version string")
    got = line_dedup.remove_repeated_passages(docs).collect()
    left = lambda t: t.replace("\n".join(passage) + "\n", "")
    of = lambda i: sorted((r.text or "", r.ranges, r.version) for r in got if r.doc_id == i)
    assert of(0) == [(texts[0], 0, "x")] and of(None) == [(texts[0], 9, "y")]
    assert of(1) == [(left(texts[1]), 1, "x")] and of(3) == [("", 3, "x")]
    assert sum(single in (r.text or "") and "\n".join(pair) in r.text for r in got) >= 5
    assert len(got) == len(rows) and sum(passage[2] in (r.text or "") for r in got) == 2


def test_what_stays_of_repeated_text_is_short(documents):
    """No stretch of lines with more than 50 words is left twice, however copies were changed."""
    rng = random.Random(12)
    pool = [" ".join(words(rng, rng.choice([1, 3, 8, 15, 28, 60]), 10**6)) for _ in range(60)]
    texts = []
    for _ in range(40):
        at = rng.randrange(50)
        lines = pool[at : at + rng.randrange(2, 12)]
        lines[rng.randrange(len(lines))] = " ".join(words(rng, 6, 10**6))
        texts.append("\n".join([" ".join(words(rng, 5, 10**6)), *lines, "", " ".join(words(rng, 7, 10**6))]))
    left = {r.doc_id: [x for x in r.text.split("\n") if x] for r in line_dedup.remove_repeated_passages(documents(texts)).collect()}
    original = {i: "\n".join(x for x in t.split("\n") if x) for i, t in enumerate(texts, 1)}
    seen = Counter()
    for i, lines in left.items():
        runs = set()
        for a in range(len(lines)):
            for b in range(a + 1, len(lines) + 1):
                run = "\n".join(lines[a:b])
                if len(run.split()) > 50 and run in original[i]:
                    runs.add(run)
                    break
        seen.update(runs)
    assert seen and max(seen.values()) == 1
    everything = {x for lines in left.values() for x in lines}
    assert everything == {x for t in texts for x in t.split("\n") if x}
