"""Licence scans: notice phrases and SPDX tags found in whole texts."""

from __future__ import annotations

import re
from collections.abc import Iterator

import ahocorasick
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Licence names, and the family each stands for.
NAMES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}
#: Sentences that open licence notices, and names of further licences.
NOTICES = {
    "permission is hereby granted free of charge": "mit",
    "redistribution and use in source and binary forms": "bsd",
    "bsd license": "bsd",
    "mozilla public license": "mpl",
    "eclipse public license": "epl",
    "boost software license": "bsl",
    "creative commons attribution": "cc",
}
TAG = "spdx license identifier"
PERMISSIVE = frozenset(("mit", "apache", "bsd", "0bsd", "bsl", "isc", "zlib", "unlicense"))

#: A-Z to lower case and every other ASCII character but letters and digits to a space; bytes of other characters stay.
FOLD = bytes(c + 32 if 65 <= c <= 90 else c if 48 <= c <= 57 or 97 <= c <= 122 or c > 127 else 32 for c in range(256))
MARKER = re.compile(r"SPDX-License-Identifier:", re.I)
#: A bracket, an operator or an identifier; a full stop or colon after it belongs to the text.
TOKEN = re.compile(r"[ \t]*([()]|[\w+-]+(?:[.:]+[\w+-]+)*)")
BINDS = {"or": 1, "and": 2, "with": 3}


def family(identifier: str) -> str:
    """The licence family of an SPDX identifier: Apache-2.0 is apache."""
    return identifier.lower().rstrip("+").split("-")[0]


def postfix(expression: str) -> list[str] | None:
    """The expression's identifiers and operators in postfix order, by the shunting-yard method; None if malformed."""
    output, waiting, operand_next = [], [], True
    for token in re.findall(r"[()]|[^\s()]+", expression):
        word = token.lower()
        if token == "(" and operand_next:
            waiting.append(token)
        elif word in BINDS and not operand_next:
            while waiting and BINDS.get(waiting[-1], 0) >= BINDS[word]:
                output.append(waiting.pop())
            waiting.append(word)
            operand_next = True
        elif token == ")" and not operand_next and "(" in waiting:
            while (top := waiting.pop()) != "(":
                output.append(top)
        elif token not in "()" and word not in BINDS and operand_next:
            output.append(token)
            operand_next = False
        else:
            return None
    return None if operand_next or "(" in waiting else output + waiting[::-1]


def expression_at(text: str, at: int) -> str:
    """The longest whole expression that starts at ``at``; it ends where the next word can't continue it."""
    start = end = at
    depth, operand_next = 0, True
    while token := TOKEN.match(text, at):
        word = token[1].lower()
        if word == "(" and operand_next:
            depth += 1
        elif word == ")" and not operand_next and depth:
            depth -= 1
        elif word in BINDS and not operand_next:
            operand_next = True
        elif word not in "()" and word not in BINDS and operand_next:
            operand_next = False
        else:
            break
        at = token.end()
        if not operand_next and not depth:
            end = at
    return text[start:end]


def evaluate(expression: str) -> tuple[set[str], bool] | None:
    """The licence families an expression names, and whether permissive ones suffice to use the text."""
    order, stack = postfix(expression), []
    if order is None:
        return None
    for token in order:
        if token in BINDS:
            right, left = stack.pop(), stack.pop()
            stack.append(left if token == "with" else
                         (left[0] | right[0], (left[1] or right[1]) if token == "or" else (left[1] and right[1])))
        else:
            stack.append(({family(token)}, family(token) in PERMISSIVE))
    return stack[0]


def phrases() -> ahocorasick.Automaton:
    """All names, notices and the tag, each between spaces."""
    found = ahocorasick.Automaton()
    for phrase, label in {**NAMES, **NOTICES, TAG: ""}.items():
        found.add_word(f" {phrase} ", (phrase, label, len(phrase.split())))
    found.make_automaton()
    return found


def scan(text: str | None, known: ahocorasick.Automaton) -> tuple:
    """One text's words, places of licence names, labels, and how surely it is licensed and permissive."""
    tokens = (text or "").encode("utf-8", "replace").translate(FOLD).split()
    line = f" {b' '.join(tokens).decode('utf-8')} "
    starts, base, labels, evidence, permissive, spaces, seen = [], set(), set(), set(), None, 0, 0
    for end, (phrase, label, size) in known.iter(line):
        spaces, seen = spaces + line.count(" ", seen, end + 1), end + 1
        evidence.add(phrase)
        if phrase in NAMES:
            starts.append(spaces - 1 - size)
            base.add(label)
        if label:
            labels.add(label)
    if TAG in evidence:
        for marker in MARKER.finditer(text):
            if result := evaluate(expression_at(text, marker.end())):
                labels |= result[0]
                permissive = result[1] if permissive is None else permissive and result[1]
    if permissive is None and labels:
        permissive = labels <= PERMISSIVE
    return (len(tokens), len(starts), min(starts, default=None), max(starts, default=None),
            ",".join(sorted(base)), ",".join(sorted(labels)), 1 - 0.5 ** len(evidence), permissive)


def scan_licenses(documents: DataFrame) -> DataFrame:
    """One row per document with its licence notices.

    Words are runs of letters, digits and characters beyond ASCII, counted
    from 0.  ``n_base``, ``first_word`` and ``last_word`` tell how often and
    where licence names stand; ``labels`` adds what notices and SPDX
    expressions say, ``permissive`` whether the text may be used under
    permissive licences alone (null without labels), and ``score`` grows with
    the number of different notices.  A null or empty text has no words and no
    labels; repeated rows are scanned each, and other columns are ignored.
    """
    def scanned(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known = phrases()
        for batch in batches:
            out = pd.DataFrame([scan(x, known) for x in batch["text"]], columns=names, dtype=object)
            out.insert(0, "doc_id", batch["doc_id"].array)
            yield out

    names = ["n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score", "permissive"]
    kinds = ["long"] * 4 + ["string"] * 2 + ["double", "boolean"]
    key = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", F.col("text").cast("string")).mapInPandas(
        scanned, ", ".join([f"doc_id {key}", *(f"{n} {k}" for n, k in zip(names, kinds))]))
