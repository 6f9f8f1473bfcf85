"""Find personal data in whole texts: fixed patterns, then a random field over word shapes.

The patterns find e-mail addresses, IP addresses, payment cards and phone
numbers. The random field reads words with a digit or one of @ = : and words after a
= or : in their context, and adds what no pattern covers, such as passwords and access
tokens. All other words are never personal data here, so each run of such words is a
sequence of its own.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from barforge.llm.random_field import RandomField, fit_field
from barforge.llm.words import Powers, text_slices, words_of

KINDS = ("email", "ip", "card", "phone")
FIELD_KINDS = (*KINDS, "secret")

# Made-up labelled sentences; [kind text] marks personal data.
LABELLED = """
Write to [email anna.berg@example.org] before noon
Contact: [email sales@shop.example.com], or call the desk
mail [email j_doe99@mail.example.net] today
reply to <[email team+news@example.org]> with 2 lines
The server at [ip 10.20.30.40] went down twice
ping [ip 192.0.2.17] and wait 30 seconds
from [ip 203.0.113.200] on port 8080
Call [phone +1 (212) 555-0147] after 5 pm
Phone: [phone +44 20 7946 0958], room 12
tel [phone +49 30 901820] or visit us
my number is [phone (415) 555-0132] at home
ring [phone 555-0199] for help
Card [card 4111 1111 1111 1111] expires 12/27
paid with [card 5500000000000004] yesterday
card number [card 4012-8888-8888-1881] was declined
password=[secret 9f8a7b6c5d4e3f2a] was found in the log
the password = "[secret hunter2x9k4]" must change
token = "[secret a94a8fe5ccb19ba61c4c0873d391e987982fbbd3]" in the file
api_key: [secret sk4f9a8b7c6d5e4f3a2b1c] is revoked
secret = '[secret 5baa61e4c9b93f3f0682250b6cf8331b7ee68fd8]' again
set token=[secret 0cc175b9c0f1b6a831c399e269772661] first
the access token "[secret 7c4a8d09ca3762af61e59520943dc26494f8941b]" leaked
password = [secret bluemountain] for the old account
set password=[secret Winter9forest] and restart
password: [secret greenriver] works again
the db_password = "[secret quietlantern]" in the settings
use passwd=[secret sunnyharbour] here
pwd = [secret oldcastle] on the test host
secret = [secret marblefountain] as before
token=[secret silverwindow] was revoked
He was born in 1984 and moved in 2003
The meeting on 12 May 2021 starts at 10:30
It costs 1,250.00 dollars or 3.5 percent more
See chapter 4, pages 120-135, for details
version 2.4.1 fixes 17 errors
about 300000 people live there
on 2020-01-31 the 3rd team won 4-2
Order 4711 was sent to room 305b
the A4 paper and the B52 plane
they sold 12*** units and 30### more
over 9000!! visitors in 24 hours
section 12.3.4 of the 2nd report
a 4x4 grid with 16 cells
ISBN 978-3-16-148410-0 is a book
Licensed under CC BY-NC 4.0. All rights reserved
License, version 3. or later
rated 5/5 @ the fair
by 10% in q3 and 7% in q4
the file report2021final.pdf has 12 pages
2 3 5 7 11 13 17 19 are primes
Note: the library closes early
There are three colours: red, green and blue
He said: nothing is lost
see https://www.example.org/page/about for more
width = height and depth = width
if left == right then stop
name=value pairs are read first
mode: automatic or manual
title: history of the town
The secret: work every day
colour = "blue" by default
""".strip().splitlines()

_MARKED = re.compile(r"\[(\w+) ([^\]]+)\]")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
_DOTTED = re.compile(r"[0-9]+(?:\.[0-9]+)*")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_NOT_DIGIT = re.compile(r"[^0-9]")
_TELLS = np.isin(np.arange(256), list(b"0123456789@=:"))
_NAMED = re.compile(r"([A-Za-z]+)[\"']? ?([=:]) ?[\"']?[^\s=:\"']+[^\s=:]*$")


def _emails(text: str) -> Iterator[tuple[int, int]]:
    # Looks left and right of each @, so a long word costs no more than its length.
    free, at = 0, text.find("@")
    while at >= 0:
        start = free + len(text[free:at].rstrip(_LOCAL))
        free = at + 1
        if start < at and (domain := _DOMAIN.match(text, at + 1)):
            yield start, domain.end()
            free = domain.end()
        at = text.find("@", free)


def _ips(text: str) -> Iterator[tuple[int, int]]:
    # Of a dotted run of numbers, each four in turn are one address.
    for run in _DOTTED.finditer(text):
        parts, at = run[0].split("."), run.start()
        for i in range(0, len(parts) - 3, 4):
            four = parts[i:i + 4]
            end = at + sum(map(len, four)) + 3
            if all(len(p.lstrip("0")) <= 3 and int(p[-3:]) <= 255 for p in four):
                yield at, end
            at = end + 1


def passes_luhn(digits: str) -> bool:
    """Whether the last digit is the check digit of the others."""
    doubled = (2 * int(d) for d in digits[-2::-2])
    return (sum(map(int, digits[-1::-2])) + sum(d - 9 * (d > 9) for d in doubled)) % 10 == 0


def pattern_spans(text: str) -> list[tuple[int, int, int]]:
    """(start, number of the kind, end) of what the patterns find, in order."""
    spans = [(start, 0, end) for start, end in _emails(text)] + [(start, 1, end) for start, end in _ips(text)]
    for match in _CARD.finditer(text):
        if match.end() - match.start() >= 12:
            digits = _NOT_DIGIT.sub("", match[0])
            if 12 <= len(digits) <= 19 and passes_luhn(digits):
                spans.append((match.start(), 2, match.end()))
    if "+" in text:
        spans += [(m.start(), 3, m.end()) for m in _PHONE.finditer(text)
                  if 9 <= len(_NOT_DIGIT.sub("", m[0])) <= 15]
    return sorted(spans)


def _is_card(text: str) -> bool:
    parts = [text, *text.split()]
    return any(12 <= len(d) <= 19 and passes_luhn(d) for d in (_NOT_DIGIT.sub("", part) for part in parts))


def word_features(word: str, earlier: str, before: str, after: str) -> list[str]:
    """Shape of a word and hints from the two words before it and the one after."""
    shape = re.sub(r"[a-z]+", "a", re.sub(r"[A-Z]+", "A", re.sub(r"[0-9]+", "0", word[:80])))
    digits = sum(c.isdigit() for c in word)
    core = re.sub(r"^.*[=:]|[\"'.,;<>]", "", word)
    names = ["any", f"shape {shape}", f"digits {min(digits, 17)}", f"size {min(len(word) // 4, 8)}"]
    names += ["hexadecimal"] * bool(re.fullmatch(r"(?=.*[a-f])[0-9a-f]{12,}", core))
    names += ["mixed"] * bool(re.search(r"[0-9][A-Za-z]", core) and re.search(r"[A-Za-z][0-9]", core) and len(core) > 7)
    names += [f"sign {c}" for c in "@+(=%" if c in word]
    key = re.match(r"([A-Za-z_]+)[=:]", word)
    names += [f"key {key[1].lower()}"] if key else []
    named = _NAMED.search(f"{earlier[-40:]} {before[-40:]} {word[:80]}")
    names += [f"value of {named[1].lower()}{named[2]}"] if named else []
    return [*names, f"before {re.sub('[^a-z=]', '', before.lower())[:12]}", f"after {after[:1]}"]


def _runs(words: Sequence[str]) -> Iterator[tuple[int, int]]:
    start, before = None, ""
    for i, word in enumerate([*words, ""]):
        tells = word != "" and (any(c in "0123456789@=:" for c in word) or before.endswith(("=", ":")))
        before = word
        if tells and start is None:
            start = i
        elif not tells and start is not None:
            yield start, i
            start = None


def fit_personal_data(labelled: Sequence[str] = LABELLED) -> RandomField:
    """Fit the random field to sentences in which [kind text] marks personal data."""
    sequences = []
    for sentence in labelled:
        text, spans, at = "", [], 0
        for mark in _MARKED.finditer(sentence):
            text += sentence[at:mark.start()]
            spans.append((len(text), len(text) + len(mark[2]), mark[1]))
            text += mark[2]
            at = mark.end()
        text += sentence[at:]
        found = list(re.finditer(r"\S+", text))
        words = ["", "", *(w[0] for w in found), ""]
        names = []
        for w in found:
            span = next((s for s in spans if s[0] < w.end() and w.start() < s[1]), None)
            names.append("O" if span is None else ("B-" if span[0] >= w.start() else "I-") + span[2])
        sequences += [([word_features(words[i + 2], words[i], words[i + 1], words[i + 3]) for i in range(a, b)],
                       names[a:b]) for a, b in _runs(words[2:-1])]
    return fit_field(sequences, ["O", *(f"{b}-{kind}" for kind in FIELD_KINDS for b in "BI")])


def field_spans(texts: pa.Array, field: RandomField) -> list[list[tuple[int, int, int]]]:
    """(start, number of the kind, end) in code points that the random field finds in each text."""
    out: list[list[tuple[int, int, int]]] = []
    powers = Powers()
    for _, _, data, offsets in text_slices(texts):
        spans = [[] for _ in range(len(offsets) - 1)]
        out += spans
        words = words_of(data, offsets, powers)
        tells = np.concatenate([[0], np.cumsum(_TELLS[data])])
        rows = words.rows
        opens = np.isin(data[words.ends - 1], list(b"=:"))
        is_value = np.append(False, opens[:-1] & (rows[1:] == rows[:-1]))[:len(rows)]
        chosen = np.flatnonzero((tells[words.ends] > tells[words.starts]) | is_value)
        if not len(chosen):
            continue
        new = np.append(True, (np.diff(chosen) > 1) | (np.diff(rows[chosen]) > 0))
        points = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])

        def word(i: int, row: int) -> str:
            known = words.firsts[row] <= i < words.firsts[row + 1]
            return data[words.starts[i]:words.ends[i]].tobytes().decode("utf-8", "replace") if known else ""

        features = [word_features(word(i, r), word(i - 2, r), word(i - 1, r), word(i + 1, r))
                    for i, r in zip(chosen, rows[chosen])]
        labels = field.decode(field.scores(features), np.diff(np.append(np.flatnonzero(new), len(chosen))))
        open_span = None
        for i, row, label, first in zip(chosen, rows[chosen], labels, new):
            kind = (label - 1) // 2 if label else None
            if open_span and (first or label == 0 or label % 2):
                spans[open_span[0]].append(open_span[1:])
                open_span = None
            if label:
                text = word(i, row)
                start = points[words.starts[i]] - points[offsets[row]]
                end = start + len(text.rstrip("\"'.,;:!?)]>#*$%&|"))
                start += len(text) - len(re.sub(r"^[A-Za-z_]+[=:]|^[\"'<\[]+", "", re.sub(r"^[A-Za-z_]+[=:]", "", text)))
                open_span = (row, int(open_span[1] if open_span else start), int(kind), int(max(end, start)))
        if open_span:
            spans[open_span[0]].append(open_span[1:])
    return out


def add_personal_data(docs: DataFrame, field: RandomField) -> DataFrame:
    """Add pattern_spans and spans: arrays of (kind, start, end), ends exclusive, in code points.

    ``spans`` holds the pattern spans and those of the random field that touch
    none of them; a card number must have a right check digit. A null or empty text has none. Columns of these names are replaced.
    """
    span = T.StructType([T.StructField("kind", T.StringType()), T.StructField("start", T.LongType()),
                         T.StructField("end", T.LongType())])
    kind = T.StructType([T.StructField(c, T.ArrayType(span)) for c in ("pattern_spans", "spans")])

    def find(texts: pa.Array) -> pa.Array:
        named = lambda spans: [{"kind": FIELD_KINDS[k], "start": a, "end": b} for a, k, b in spans]
        rows = []
        for text, more in zip(texts, field_spans(texts, field)):
            fixed = pattern_spans(text.as_py() or "")
            free = [s for s in more if s[2] > s[0] and not any(a < s[2] and s[0] < b for a, _, b in fixed)
                    and (FIELD_KINDS[s[1]] != "card" or _is_card(text.as_py()[s[0]:s[2]]))]
            rows.append({"pattern_spans": named(fixed), "spans": named(sorted(fixed + free))})
        return pa.array(rows, arrow_kind)

    spans_kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))
    arrow_kind = pa.struct([("pattern_spans", spans_kind), ("spans", spans_kind)])
    found = docs.withColumn("_found", F.arrow_udf(find, kind)("text"))
    return found.withColumns({c: F.col(f"_found.{c}") for c in ("pattern_spans", "spans")}).drop("_found")


def joined_spans(spans: str) -> Column:
    """Spans as kind:start:end, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")
