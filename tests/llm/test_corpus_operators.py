"""Operators on documents against brute-force restatements."""

import os
import random
import re
import zlib
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from barforge.llm import near_duplicates, repeated_passages, url_rules
from barforge.llm.components import connected_components
from barforge.llm.fingerprints import fingerprint, likeness, with_next
from barforge.llm.line_runs import delete_repeated_runs
from barforge.llm.mixing import mix_sources, repeat_documents
from barforge.llm.near_duplicates import near_duplicate_classes
from barforge.llm.personal_data import add_personal_data, fit_personal_data
from barforge.llm.quality_rules import fit_quality, judge_quality
from barforge.llm.repeated_passages import remove_repeated_passages
from barforge.llm.slack_packing import fullest_combination, pack_by_minimum_slack
from barforge.llm.token_matrices import best_fit_rows, pack_matrices
from barforge.llm.tokens import pieces, tokenizer_text
from barforge.llm.url_rules import judge_urls, mine_rules

WORDS = re.compile(r"[^\x20\x09-\x0D]+")


def rows_of(docs):
    return [(r["doc_id"], r["text"] or "") for r in docs.select("doc_id", "text").collect()]


def test_mix_reaches_targets_and_repeats(odd_docs):
    mixed = mix_sources(odd_docs).collect()
    assert len(mixed) == odd_docs.count()
    assert all(r["size"] == len(WORDS.findall(r["text"] or "")) and 0 <= r["copies"] <= 3 for r in mixed)
    targets = {r["source"]: (r["source_size"], r["target"]) for r in mixed}
    assert sum(t for _, t in targets.values()) == pytest.approx(sum(s for s, _ in targets.values()))
    assert all(t <= 3 * s for s, t in targets.values())
    again = Counter((r["doc_id"], r["text"], r["copies"]) for r in mix_sources(odd_docs).collect())
    assert again == Counter((r["doc_id"], r["text"], r["copies"]) for r in mixed)
    assert repeat_documents(mix_sources(odd_docs)).count() == sum(r["copies"] for r in mixed)


def test_line_runs_against_every_run(odd_docs):
    least = 10
    docs = sorted(set(rows_of(odd_docs.where("doc_id is not null"))))
    seen, deleted = set(), defaultdict(set)
    for key in docs:
        lines = [(i, x, len(WORDS.findall(x))) for i, x in enumerate(key[1].split("\n")) if WORDS.search(x)]
        for a in range(len(lines)):
            total = 0
            for b in range(a, min(len(lines), a + 2 * least)):
                total += lines[b][2]
                run = tuple(x for _, x, _ in lines[a:b + 1])
                if total >= least and run in seen:
                    deleted[key].update(range(lines[a][0], lines[b][0] + 1))
                elif total >= least:
                    seen.add(run)
    want = {i: "\n".join(x for n, x in enumerate(t.split("\n")) if n not in deleted[(i, t)]) for i, t in docs}
    got = delete_repeated_runs(odd_docs.where("doc_id is not null"), least).collect()
    assert len(got) == odd_docs.where("doc_id is not null").count()
    assert all((r["text"] or "") == want[r["doc_id"]] for r in got)
    assert delete_repeated_runs(odd_docs).count() == odd_docs.count()


def assert_repeated_windows_removed(table):
    """Compare with a list of all 13-word windows and the first document of each."""
    docs = [(float("-inf") if i is None else i, t) for i, t in rows_of(table)]
    first = {}
    for i, text in sorted(docs):
        words = WORDS.findall(text)
        for j in range(len(words) - 12):
            first.setdefault(tuple(words[j:j + 13]), i)
    want = Counter()
    for i, text in docs:
        words = WORDS.findall(text)
        gone = {k for j in range(len(words) - 12) if first[tuple(words[j:j + 13])] < i for k in range(j, j + 13)}
        want[(i, len(words), len(gone), " ".join(w for k, w in enumerate(words) if k not in gone))] += 1
    got = Counter((float("-inf") if r["doc_id"] is None else r["doc_id"], r["n_words"], r["n_removed"], r["kept_text"])
                  for r in remove_repeated_passages(table).collect())
    assert got == want


@pytest.mark.parametrize("common", [1, 10_000])
def test_passages_against_all_windows(odd_docs, monkeypatch, common):
    monkeypatch.setattr(repeated_passages, "COMMON", common)
    assert_repeated_windows_removed(odd_docs)


@pytest.mark.parametrize("common", [20, 10_000])
def test_passages_of_texts_that_repeat_phrases(spark, monkeypatch, common):
    monkeypatch.setattr(repeated_passages, "COMMON", common)
    phrases = ["go ", "one two three ", "a b c d e f g h i j k l m n o p q ", "one two three four "]
    texts = [f"start {i} " + phrases[i % 4] * (150 + 7 * i) + f"end {i}" for i in range(12)]
    texts += ["".join(f"fixed words of every row {i * k} " for k in range(300)) for i in (1, 2)]
    assert_repeated_windows_removed(spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string"))


def test_long_repetitions_are_sent_as_few_different_parts():
    anchors = repeated_passages._anchors(pa.array(["over and over again " * 50_000]))
    assert len(anchors[0]) == 1
    parts = repeated_passages._stretches(pa.array(["over and over again " * 50_000]), anchors,
                                         pa.array([[]], pa.list_(pa.int64())))[0].as_py()
    assert len({part["words"] for part in parts}) <= 2 and max(len(part["words"]) for part in parts) < 500


def test_near_duplicates_share_a_class(odd_docs):
    got = near_duplicate_classes(odd_docs).collect()
    classes = {r["doc_id"]: r["class_id"] for r in got if r["doc_id"] is not None}
    assert classes[21] == classes[24] == classes[9] == 9      # exact copies
    assert classes[27] == classes[15] == 15                   # one word changed
    assert classes[30] == 30 and classes[33] == 33            # only a passage in common
    assert len(got) == odd_docs.count() and all(r["class_id"] is not None for r in got)


@pytest.mark.parametrize("block", [512, 20])
def test_near_duplicates_among_many_variants_against_every_pair(spark, monkeypatch, block):
    monkeypatch.setattr(near_duplicates, "BLOCK", block)
    rng = random.Random(3)
    base = [f"w{i}" for i in range(200)]
    texts = []
    for n in range(120):  # most variants are too far from each other, some pairs are not
        words = list(base)
        for at in rng.sample(range(200), 3):
            words[at] = f"new{n}"
        texts.append(" ".join(words))
    a, b = zip(*combinations(range(len(texts)), 2))
    alike = near_duplicates.are_similar(pa.array([texts[i] for i in a]), pa.array([texts[i] for i in b])).to_pylist()
    want = list(range(len(texts)))
    for i, j in (pair for pair, same in zip(zip(a, b), alike) if same):
        low, high = sorted((want[i], want[j]))
        want = [low if c == high else c for c in want]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r["doc_id"]: r["class_id"] for r in near_duplicate_classes(docs).collect()}
    assert len(set(want)) > 20 and got == dict(enumerate(want))


def test_components_of_a_long_chain_and_a_hub(spark):
    edges = [(i, i + 1) for i in range(50)] + [(100, i) for i in range(101, 160)] + [(7, 7)]
    found = connected_components(spark.createDataFrame(edges, "a long, b long")).collect()
    assert {(r["node"], r["component"]) for r in found} == \
        {(i, 0) for i in range(51)} | {(i, 100) for i in range(100, 160)}


def test_quality_statistics_and_held_out_labels(spark, odd_docs):
    good = [(i, " ".join(f"word{(i * 7 + k * k) % 97}x" for k in range(40)), 1) for i in range(300)]
    bad = [(i, " ".join(f"w{(i * 5 + k) % 89}###" for k in range(40)), 0) for i in range(300, 500)]
    table = spark.createDataFrame(good + bad, "doc_id long, text string, quality int")
    model = fit_quality(table.where("doc_id % 2 = 0"), table.select("doc_id", "quality"))
    judged = judge_quality(table.where("doc_id % 2 = 1"), model).collect()
    assert all(r["kept"] == bool(r["quality"]) for r in judged)
    for r in judge_quality(odd_docs, model).collect():
        words, lines = WORDS.findall(r["text"] or ""), [x for x in (r["text"] or "").split("\n") if WORDS.search(x)]
        phrases = Counter(tuple(words[i:i + 5]) for i in range(len(words) - 4))
        again = {i + k for i in range(len(words) - 4) if phrases[tuple(words[i:i + 5])] > 1 for k in range(5)}
        s = r["statistics"]
        assert (s["n_words"], s["word_chars"], s["n_dup_lines"], s["n_repeat_words"]) == \
            (len(words), sum(map(len, words)), len(lines) - len(set(lines)), len(again))
    nothing = fit_quality(table, table.select("doc_id", "quality").limit(0))
    assert judge_quality(table, nothing).where("kept").count() > 0


def test_quality_rules_learn_words_of_toxic_documents(spark):
    # Made-up texts; "grumbleworth" stands for an insult and marks toxic ones.
    def text(i, toxic):
        words = [f"w{chr(97 + (i * 7 + k * k) % 23)}{chr(97 + (i + k) % 19)}" for k in range(40)]
        return " ".join([*words[:20], *["Grumbleworth!"] * toxic, *words[20:]])
    rows = [(i, text(i, int(i % 5 < 2)), 1, int(i % 5 < 2) or None) for i in range(400)]
    table = spark.createDataFrame(rows, "doc_id long, text string, quality int, toxic int")
    model = fit_quality(table.where("doc_id < 200"), table.select("doc_id", "quality", "toxic"))
    judged = judge_quality(table.where("doc_id >= 200"), model).collect()
    assert all(r["kept"] == (r["toxic"] is None) for r in judged)


def test_fingerprints_estimate_common_shingles(spark):
    texts = [" ".join(f"w{k}" for k in range(start, start + 600)) for start in (0, 100, 300, 5000)]
    pairs = spark.createDataFrame([(texts[0], t) for t in texts] + [(None, "")], "a string, b string")
    near = [r[0] for r in pairs.select(likeness(fingerprint("a"), fingerprint("b"))).collect()]
    assert near == pytest.approx([1, 496 / 696, 296 / 896, 0, 1], abs=0.1)


def test_next_row_in_descending_order(spark):
    ids = [5, 900, -3, 17, 18, 44, 2**60]
    docs = spark.createDataFrame([(i, f"t{i}") for i in ids], "doc_id long, text string").repartition(4)
    got = {r["doc_id"]: r["after"] for r in with_next(docs, {"text": "after"}).collect()}
    down = sorted(ids, reverse=True)
    assert got == {a: f"t{b}" for a, b in zip(down, down[1:] + down[:1])}


def test_packing_loses_nothing_and_leaves_little_room(odd_docs):
    from tokenizers import Tokenizer
    reference = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    want = Counter((i, zlib.crc32(np.array(reference.encode(t, add_special_tokens=False).ids + [2], "<u4").tobytes()))
                   for i, t in rows_of(odd_docs))
    pieces = pack_by_minimum_slack(odd_docs.coalesce(1), tokenizer_text(), 256).collect()
    sequences, documents = defaultdict(list), defaultdict(dict)
    for p in pieces:
        sequences[p["sequence_id"]].append((p["offset"], p["length"]))
        documents[p["doc_id"]].setdefault(p["start"], []).append(p["ids"])
    for parts in sequences.values():
        parts.sort()
        assert [at for at, _ in parts] == list(np.cumsum([0] + [n for _, n in parts[:-1]]))
        assert sum(n for _, n in parts) <= 256
    assert len(sequences) <= sum(p["length"] for p in pieces) / 256 + 2
    once = {i for i, n in Counter(i for i, _ in rows_of(odd_docs)).items() if n == 1}
    for i in once:
        ids = b"".join(part[0] for _, part in sorted(documents[i].items()))
        assert (i, zlib.crc32(ids)) in want
    assert sorted(fullest_combination({7: 1, 5: 2, 4: 1}, 16)) == [4, 5, 7]


def test_added_tokens_in_a_text_keep_their_ids():
    from tokenizers import Tokenizer
    reference = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    added = [t.content for t in reference.get_added_tokens_decoder().values()]
    texts = [text for t in added for text in (t, f"one {t} two", f"é{t}{t}\n\n{t[:-1]} {t}", f"a  {t}  b")]
    batch = pa.record_batch({"doc_id": list(range(len(texts))), "text": texts})
    got = [ids.tolist() for _, _, _, ids in pieces([batch], tokenizer_text(), 1000, None)]
    assert added and got == [reference.encode(t, add_special_tokens=False).ids for t in texts]


def test_matrices_hold_every_token_once(odd_docs):
    rows = best_fit_rows([5, 9, 1, 10, 4, 2], 10)
    assert sorted(i for row in rows for i in row) == list(range(6)) and len(rows) == 4
    tokens = Counter()
    for m in pack_matrices(odd_docs, tokenizer_text(), width=128, tokens_per_matrix=4096).collect():
        ids = np.frombuffer(m["ids"], "<u4")
        positions = np.frombuffer(m["positions"], "<u2")
        start = 0
        for end, doc, at in zip(m["segment_ends"], m["doc_ids"], m["doc_starts"]):
            assert list(positions[start:end]) == list(range(end - start))
            if at is not None:
                tokens[doc] += end - start
            start = end
        assert len(ids) == start == m["n_rows"] * 128
    packed = pack_by_minimum_slack(odd_docs, tokenizer_text())
    assert tokens == Counter({r[0]: r[1] for r in packed.groupBy("doc_id").agg(F.sum("length")).collect()})


def test_personal_data_patterns_and_learned_spans(spark):
    # Made-up personal data and credentials.
    texts = ["é a.b@c.example.org, x@y and p@q.example", "at 10.0.0.1.10.0.0.2 or 300.1.1.1",
             "4111 1111 1111 1111 or 4111 1111 1111 1112", "call +1 (212) 555-0147 now", None, "",
             'use token = "3f786850e387550fdab836ed7e6dc881de23001b" in 1999', "a" * 200_000]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    found = {r["doc_id"]: [(s["kind"], texts[r["doc_id"]][s["start"]:s["end"]]) for s in r["spans"]]
             for r in add_personal_data(docs, fit_personal_data()).collect()}
    assert found == {0: [("email", "a.b@c.example.org"), ("email", "p@q.example")],
                     1: [("ip", "10.0.0.1"), ("ip", "10.0.0.2")], 2: [("card", "4111 1111 1111 1111")],
                     3: [("phone", "+1 (212) 555-0147")], 4: [], 5: [],
                     6: [("secret", "3f786850e387550fdab836ed7e6dc881de23001b")], 7: []}


def test_urls_by_listed_and_mined_rules(spark):
    labelled = [(f"http://{'spam' if i % 4 == 0 else 'fine'}.example.com/a/{i}", int(i % 4 == 0)) for i in range(400)]
    rules = mine_rules(spark.createDataFrame([*labelled, (None, 1)], "url string, bad int"))
    assert rules == [frozenset({"host spam"})]
    urls = ["HTTP://A.Example.NET/x?y", "http://net", "https://spam.example.com/q", "nothing", None, "http://notnet.org/"]
    pages = spark.createDataFrame([(i, u, "clash") for i, u in enumerate(urls)], "page_id int, url string, host string")
    got = {r["page_id"]: (r["host"], r["path"], r["rule"], r["verdict"])
           for r in judge_urls(pages, [("net", "/", "block")], rules).collect()}
    assert got == {0: ("a.example.net", "/x", "net/", "block"), 1: ("net", "", None, "allow"),
                   2: ("spam.example.com", "/q", None, "block"), 3: ("", "", None, "allow"),
                   4: ("", "", None, "allow"), 5: ("notnet.org", "/", None, "allow")}


@pytest.mark.parametrize("index_bytes", [url_rules.INDEX_BYTES, 0])
def test_rare_bad_hosts_are_mined_from_many_urls(spark, monkeypatch, index_bytes):
    monkeypatch.setattr(url_rules, "INDEX_BYTES", index_bytes)
    labelled = spark.range(60_000).selectExpr(
        "concat('http://', if(id < 40, 'rare', concat('h', id % 500)), '.example.com/', if(id < 40, 'x/', ''), id) as url",
        "int(id < 40) as bad")
    rules = mine_rules(labelled)
    assert rules == [frozenset({"host rare"}), frozenset({"path x"})]
    urls = ["http://rare.example.com/new", "http://h1.example.com/new", "http://h1.example.com/x/", None]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id int, url string")
    got = {r["page_id"]: r["verdict"] for r in judge_urls(pages, [], rules).collect()}
    assert got == {0: "block", 1: "allow", 2: "block", 3: "allow"}


def test_empty_tables_give_empty_results(odd_docs):
    none, tokenizer = odd_docs.limit(0), tokenizer_text()
    model = fit_quality(none, none.select("doc_id", F.lit(1).alias("quality")))
    for result in (mix_sources(none), delete_repeated_runs(none), remove_repeated_passages(none),
                   near_duplicate_classes(none), judge_quality(none, model), with_next(none, {"text": "after"}),
                   add_personal_data(none, fit_personal_data()), pack_by_minimum_slack(none, tokenizer),
                   pack_matrices(none, tokenizer)):
        assert result.count() == 0


def test_url_rules_equal_those_of_all_token_combinations(spark):
    rng = random.Random(3)
    labelled = []
    for i in range(600):
        steps = [x for x in "abcde" if rng.random() < 0.5]
        bad = rng.random() < (0.9 if {"a", "b"} <= set(steps) or {"c", "d", "e"} <= set(steps) else 0.2)
        labelled.append((f"http://h{i % 3}.example.com/{'/'.join(steps)}", int(bad)))
    counts = {}
    for url, bad in labelled:
        host, _, path = url[7:].partition("/")
        tokens = [f"host {x}" for x in host.split(".")] + [f"path {x}" for x in path.split("/") if x]
        for size in range(1, 5):
            for some in combinations(tokens, size):
                n = counts.setdefault(frozenset(some), [0, 0])
                n[0] += bad
                n[1] += 1
    rules = {s for s, (bad, n) in counts.items() if bad >= 20 and bad >= 0.6 * n}
    minimal = {s for s in rules if not any(other < s for other in rules)}
    assert len(minimal) > 2
    assert set(mine_rules(spark.createDataFrame(labelled, "url string, bad int"), min_urls=20)) == minimal


def test_deep_paths_shared_by_many_urls_are_mined_as_one_token(spark):
    deep = "/".join(f"step{i}" for i in range(40))
    labelled = [(f"http://{'x' if i % 4 < 2 else 'y'}.example.com/{deep}/{i}", int(i % 4 == 0)) for i in range(160)]
    labelled += [(f"http://x.example.com/{i}", 0) for i in range(80)]
    labelled += [(f"http://x.example.com/{deep}/more/{i}", 1) for i in range(40)]
    rules = mine_rules(spark.createDataFrame(labelled, "url string, bad int"))
    assert rules == [frozenset({"path more"}), frozenset({"host x", "path step0"})]
    assert mine_rules(spark.createDataFrame([], "url string, bad int")) == []


def test_secrets_without_digits_are_found_and_ordinary_words_left(spark):
    # Made-up credentials.
    texts = ["password = correcthorse", "the password=Tr0ub4dor was old", 'my_password = "velvetmorning" here',
             "set token = purplecloud", "The password must be long: use several words", "Remember: token words are fine",
             "He wrote: password rules are dull", "a = b and total = sum", "password =", "= : =: :"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    found = {r["doc_id"]: [texts[r["doc_id"]][s["start"]:s["end"]] for s in r["spans"]]
             for r in add_personal_data(docs, fit_personal_data()).collect()}
    assert found == {0: ["correcthorse"], 1: ["Tr0ub4dor"], 2: ["velvetmorning"], 3: ["purplecloud"],
                     **{i: [] for i in range(4, 10)}}
