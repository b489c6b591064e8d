"""Find secrets in texts: fixed patterns, plus values that would be hard to guess.

Patterns find assignments, access keys and long hexadecimal runs. Beyond them, any value in
a credential context ("password is ...") is priced by the cheapest way to build it from
common words, dates, repeats, keyboard walks and single characters; a value that costs many
guesses even so was made by a machine or a careful person, and is reported too.
"""

from __future__ import annotations

import hashlib
import math
import re

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from callframe.llm.tables import with_results

#: Kinds of spans in listing order: pattern, group that is measured, least length.
PATTERNS = {
    "assign": (
        re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A),
        2, 12,
    ),
    "access": (re.compile(r"AKIA[A-Z0-9]+"), 0, 18),
    "hex": (re.compile(r"[0-9a-f]+"), 0, 16),
}
KINDS = [*PATTERNS, "guess"]
#: A cheap test that every text with a span of any kind passes.
POSSIBLE = r"(?i:pass(word|wd|phrase|code)|pwd|secret|token|credential|api[_-]?key|private[_-]?key)|AKIA|[0-9a-f]{16}"
#: What ends an unquoted value, besides a blank: a closing quote, markup, or a separator
#: before a further field. Other separators can belong to a password.
VALUE_END = r"""["'](?:[,;:&)}\]>]|$)|</?[a-z]+[\s/>]|["')}\]]*[&;,][{\[]*\\*["']?[a-z_][\w.\x20-]{0,40}\\*["']?\x20*[:=]"""
CONTEXT = re.compile(
    r"""(?:pass(?:word|wd|phrase|code)|pwd|secret|token|credentials?|api[_-]?key|private[_-]?key)\\*["']?"""
    r"""\x20*(?:\x20is\x20|[:=]>?)\x20*"""
    # A quoted value ends at the same quote (in quoted JSON: with its backslashes).
    r"""(?:(?P<quote>\\*["'])(?P<quoted>(?:(?!(?P=quote))(?:\\[!-~]|[!-~])){6,})"""
    rf"""|(?!\\*["'])(?P<bare>(?:(?!{VALUE_END})[!-~]){{6,}}))""",
    re.I | re.A,
)
#: Words that people put into passwords, most common first.
COMMON_WORDS = (
    "password pass admin welcome love dragon monkey master login princess sunshine shadow football "
    "baseball superman batman hello freedom secret letmein access summer winter spring autumn "
    "flower hunter soccer killer computer internet test user root guest default change qwerty "
    "token key example sample none null true false required your"
).split()
KEYBOARD_ROWS = ("1234567890", "qwertyuiop", "asdfghjkl", "zxcvbnm", "abcdefghijklmnopqrstuvwxyz")
DATE = re.compile(r"(?:19|20)\d\d(?:[-/.]?(?:0[1-9]|1[0-2])[-/.]?(?:0[1-9]|[12]\d|3[01]))?|(?:0[1-9]|[12]\d|3[01])[-/.]?(?:0[1-9]|1[0-2])[-/.]?(?:19|20)\d\d")
#: Letter pairs that make up most of English text, and runs of letters that can be a word.
COMMON_PAIRS = set(
    "th he in er an re on at en nd ti es or te of ed is it al ar st to nt ng se ha as ou io le ve co me de hi ri ro ic "
    "ne ea ra ce li ch ll be ma si om ur ca el ta la ns di fo ho pe ec pr no ct us ac ot il tr ly nc et ut ss so rs un "
    "lo wa ge ie wh ee wi em ad ol rt po we na ul ni ts mo ow pa im mi ai sh ir su id os iv ia am fi ci vi pl ig tu ev "
    "ld ry mp fe bl ab gh ty op wo sa ay ex ke fr oo av ag if ap gr od bo sp rd do uc bu ei ov by rm ep tt oc fa ef cu rn".split()
)
RUN = re.compile(r"(?<![A-Za-z])[A-Za-z][a-z]{3,}|(?<=[a-z])[A-Z][a-z]{3,}|[A-Z]{4,}")
_LEET = str.maketrans("0134578@$!", "oleastbasi")
_RANK = {w: i + 1 for i, w in enumerate(COMMON_WORDS)}
_LONGEST = max(map(len, COMMON_WORDS))
_STEPS = {(a, b) for row in KEYBOARD_ROWS for a, b in [*zip(row, row[1:]), *zip(row[1:], row)]}
#: Each further part also has to be guessed in its place.
PART_COST = 0.5
#: Values from this cost on are secrets: random ones of eight characters, but no ten-digit number.
LEAST_COST = 10.1


def character_costs(value: str) -> tuple[float, float, float]:
    """log10 of the choices for one digit, letter and mark, by the alphabet that a value uses."""
    if not re.search("[A-Za-z]", value):
        return 1.0, 1.41, 1.5
    # A leading capital alone does not make mixed case.
    mixed = re.search("[a-z]", value) and re.search("[A-Z]", value[1:])
    size = (52 if mixed else 26) + 10 * bool(re.search("[0-9]", value)) + 33 * bool(re.search("[^A-Za-z0-9]", value))
    return (math.log10(size),) * 3


def guess_cost(value: str) -> float:
    """log10 of the guesses needed for a value, over its cheapest segmentation."""
    n, lower = len(value), value.lower()
    plain = lower.translate(_LEET)
    best = [0.0] + [math.inf] * n

    def reach(i: int, j: int, cost: float) -> None:
        best[j] = min(best[j], best[i] + cost)

    same = walk = 0  # ends of the run and of the walk around position i
    digit, letter, mark = character_costs(value)
    for i, c in enumerate(value):
        reach(i, i + 1, digit if c.isdigit() else letter if c.isalpha() else mark)
        if run := RUN.match(value, i):
            pairs = [lower[k : k + 2] in COMMON_PAIRS for k in range(i, run.end() - 1)]
            if sum(pairs) >= 0.7 * len(pairs):  # reads like a word, or like several if long
                reach(i, run.end(), max(5.0, 0.45 * len(run[0])) + PART_COST)
        for j in range(i + 3, min(i + _LONGEST, n) + 1):
            rank = _RANK.get(lower[i:j]) or 2 * _RANK.get(plain[i:j], 0)
            if rank:
                varied = sum(x.isupper() for x in value[i:j])
                reach(i, j, math.log10(rank) + PART_COST + (0.3 * min(varied, j - i - varied) + 0.3 if varied else 0))
        if date := DATE.match(value, i):
            reach(i, date.end(), PART_COST + (2.1 if date.end() - i == 4 else 4.6))
        if i >= same:
            same = i + 1
            while same < n and value[same] == c:
                same += 1
        if same - i >= 3:
            reach(i, same, 1.5 + math.log10(same - i) + PART_COST)
        if i >= walk - 1:
            walk = i + 1
            while walk < n and (lower[walk - 1], lower[walk]) in _STEPS:
                walk += 1
        if walk - i >= 3:
            reach(i, walk, 1.7 + math.log10(walk - i) + PART_COST)
    return best[n]


def find_spans(text: str, least_cost: float = LEAST_COST) -> list[tuple[int, int, int]]:
    """(start, kind number, end) of all spans in a text, in order, in characters."""
    spans = []
    for kind, (pattern, group, least) in enumerate(PATTERNS.values()):
        spans += [(m.start(), kind, m.end()) for m in pattern.finditer(text) if len(m[group]) >= least]
    covered = sorted((s, e) for s, _, e in spans)
    for m in CONTEXT.finditer(text):
        value, start = m[m.lastgroup], m.start(m.lastgroup)
        if not (m["quote"] and text.startswith(m["quote"], m.end())):
            value = value.rstrip("\"',;.)")
        end = start + len(value)
        if not any(s < end and start < e for s, e in covered) and guess_cost(value) >= least_cost:
            spans.append((start, len(PATTERNS), end))
    return sorted(spans)


def scan_secrets(docs: DataFrame, text: str = "text", least_cost: float = LEAST_COST) -> DataFrame:
    """Add ``secrets`` (``kind``, ``start``, ``end``), ``spans`` and ``base_sha256`` to every row.

    ``spans`` lists ``kind:start:end`` by start, then kind, joined by commas; positions are
    code points and ends exclusive. ``base_sha256`` is the digest of that list for the
    pattern kinds alone. Null and empty texts have no spans. Overlaps of different kinds all
    stay. Texts of any length are read whole; input columns named like a result are replaced.
    """

    @F.pandas_udf("struct<secrets:array<struct<kind:string,start:int,end:int>>,spans:string,base_sha256:string>")
    def scan(texts: pd.Series) -> pd.DataFrame:
        rows = []
        for value in texts:
            found = find_spans(value, least_cost) if value else []
            said = [f"{KINDS[k]}:{s}:{e}" for s, k, e in found]
            base = ",".join(x for x, (_, k, _) in zip(said, found) if k < len(PATTERNS))
            rows.append(
                ([{"kind": KINDS[k], "start": s, "end": e} for s, k, e in found], ",".join(said),
                 hashlib.sha256(base.encode()).hexdigest())
            )
        return pd.DataFrame(rows, columns=["secrets", "spans", "base_sha256"])

    # Only texts that can hold a secret travel to Python; the others arrive there as null.
    step = docs.withColumn("_found", scan(F.when(F.col(text).rlike(POSSIBLE), F.col(text))))
    return with_results(
        step, secrets=F.col("_found.secrets"), spans=F.col("_found.spans"), base_sha256=F.col("_found.base_sha256")
    ).drop("_found")
