"""Token ids with word ends and long blanks, and packing without padding, against the tokenizers themselves."""

import os
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from barforge.llm.group_packing import Piece, first_fit_decreasing, pack_in_groups
from barforge.llm.tokens import byte_level_encoder, tokenizer_text
from barforge.llm.word_tokens import word_encoder

WORDS, BYTES = "word_bpe_49k.json", "byte_bpe_50k.json"


@pytest.fixture(scope="module")
def reference():
    return {name: Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], name)) for name in (WORDS, BYTES)}


def test_word_ids_equal_the_tokenizers(reference):
    rng = random.Random(1)
    encode = word_encoder(tokenizer_text(name=WORDS))
    signs = "abcXYZ'''srelvtmd’σΣİıſKÅéé01²½٣ \t\n\x0b\x1c\x1f\x85\xa0 ​　!?.-_<|>中あ한😀ß̧́"
    texts = ["".join(rng.choice(signs) for _ in range(rng.randint(0, 40))) for _ in range(3000)]
    texts += ["", "We'll say 'stop' ''s", "a<|endoftext|>B", "-" * 50_000, "x" * 50_000, " " * 2_000_000 + "I'M"]
    for text in texts:
        assert encode(text).tolist() == reference[WORDS].encode(text, add_special_tokens=False).ids, ascii(text[:99])


def test_long_blanks_equal_the_tokenizers(reference):
    encode = byte_level_encoder(tokenizer_text())
    for text in (" " * 5_000_000 + "a", "b\n" + "\n" * 5_000_000, " \n" * 600_000 + "b", "\t" * 12_000 + " c",
                 "a" + "　" * 20_000 + "<|endoftext|>" + " " * 20_000 + "<|endoftext|>"):
        assert encode(text).tolist() == reference[BYTES].encode(text, add_special_tokens=False).ids


def test_first_fit_takes_the_first_sequence_with_room():
    rng = random.Random(2)
    for _ in range(50):
        lengths = [rng.randint(1, 60) for _ in range(rng.randint(0, 80))]
        rooms, want = [], []
        for n in sorted(lengths, reverse=True):
            at = next((i for i, room in enumerate(rooms) if room >= n), len(rooms))
            if at == len(rooms):
                rooms.append(64)
                want.append([])
            rooms[at] -= n
            want[at].append(n)
        got = first_fit_decreasing([Piece(0, 0, np.zeros(n), n) for n in lengths], 64)
        assert [[len(p.ids) for p in s] for s in got] == want


def test_every_token_once_and_no_padding(odd_docs, reference):
    docs = odd_docs.select("doc_id", "text", "size").collect()
    want = Counter((r["doc_id"], tuple(reference[WORDS].encode(r["text"] or "", add_special_tokens=False).ids + [2]))
                   for r in docs)
    width = 256
    pieces = pack_in_groups(odd_docs, tokenizer_text(name=WORDS), width).collect()
    sequences, documents = defaultdict(list), defaultdict(lambda: defaultdict(Counter))
    for p in pieces:
        ids = np.frombuffer(p["ids"], "<u4")
        assert len(ids) == p["length"] > 0
        sequences[p["sequence_id"]].append((p["offset"], p["length"]))
        documents[p["doc_id"], p["doc_tokens"]][p["start"]][tuple(ids.tolist())] += 1
    for parts in sequences.values():
        parts.sort()
        assert [at for at, _ in parts] == list(np.cumsum([0] + [n for _, n in parts[:-1]]))
        total = sum(n for _, n in parts)
        assert total == width or total < width and total.bit_count() == 1
    assert sum(p["length"] for p in pieces) == sum(n * len(ids) for (_, ids), n in want.items())
    for (doc, ids), copies in want.items():
        if copies == 1 and sum(d == doc and len(i) == len(ids) for d, i in want) == 1:
            got = [i for _, part in sorted(documents[doc, len(ids)].items()) for x in part for i in x]
            assert tuple(got) == ids
    assert pack_in_groups(odd_docs.limit(0), tokenizer_text(name=WORDS)).count() == 0
