"""Find credentials in texts.

An Aho-Corasick automaton passes over each text once and reports the keywords
that credentials contain.  Expressions are then tried only at those places, and
token formats that carry a checksum must also pass it.  Long hexadecimal
strings have no keyword; any run of 24 digits is seen by one plain scan.
"""

from __future__ import annotations

import re
import zlib

from pyspark.sql import DataFrame

from obsflow.llm.text import map_texts

#: Kinds of findings, in the order that breaks ties of position.
KINDS = ("assign", "access", "hex", "github", "npm")

ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
    re.IGNORECASE | re.ASCII)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{24,}")
GITHUB = re.compile(r"gh[pousr]_([A-Za-z0-9]{30})([A-Za-z0-9]{6})(?![A-Za-z0-9])")
NPM = re.compile(r"npm_([A-Za-z0-9]{30})([A-Za-z0-9]{6})(?![A-Za-z0-9])")

#: Keyword in lower case, and the kind of credential that starts with it.
KEYWORDS = {
    "password": "assign", "passwd": "assign", "secret": "assign", "token": "assign",
    "api_key": "assign", "apikey": "assign", "akia": "access", "npm_": "npm",
    "ghp_": "github", "gho_": "github", "ghu_": "github", "ghs_": "github", "ghr_": "github",
}

BASE62 = "0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz"

FINDINGS = "array<struct<kind:string,start:int,end:int>>"


def checksum(body: str) -> str:
    """CRC-32 of a token's random part in six base-62 digits."""
    value, digits = zlib.crc32(body.encode()), ""
    for _ in range(6):
        value, digit = divmod(value, 62)
        digits = BASE62[digit] + digits
    return digits


def _matches(kind: str, text: str, at: int) -> tuple[int, bool] | None:
    """End of the expression of ``kind`` that starts at ``at``, and if it is a finding."""
    if kind == "assign":
        found = ASSIGN.match(text, at)
        return found and (found.end(), len(found[2]) >= 6)
    if kind == "access":
        found = ACCESS.match(text, at)
        return found and (found.end(), found.end() - at >= 20)
    found = (GITHUB if kind == "github" else NPM).match(text, at)
    return found and (found.end(), checksum(found[1]) == found[2])


def find_secrets(text: str, automaton) -> list[dict]:
    """Findings of a text by start, then kind; ends are exclusive, in code points."""
    lower = text.lower()
    if len(lower) != len(text):  # some capital letters grow when made small
        lower = "".join(c if len(c.lower()) != 1 else c.lower() for c in text)
    found, done = [], dict.fromkeys(KINDS, 0)
    hits = sorted((end - len(word) + 1, KEYWORDS[word]) for end, word in automaton.iter(lower))
    for at, kind in hits:
        if at >= done[kind] and (match := _matches(kind, text, at)):
            done[kind] = match[0]
            if match[1]:
                found.append((at, KINDS.index(kind), match[0]))
    found += [(m.start(), KINDS.index("hex"), m.end()) for m in HEX.finditer(text)]
    return [{"kind": KINDS[kind], "start": at, "end": end} for at, kind, end in sorted(found)]


def with_secrets(df: DataFrame, text: str = "text", output: str = "secrets",
                 keep_text: bool = True) -> DataFrame:
    """Add the findings of each whole text as an array of (kind, start, end).

    ``assign`` is a named value of six characters or more, ``access`` a cloud
    access key id, ``hex`` a long hexadecimal string; ``github`` and ``npm``
    are tokens with a right checksum.  Findings of one kind never overlap.
    Null and empty texts have none.
    """

    def prepare():
        automaton = _automaton()
        return lambda texts: [[find_secrets(t, automaton) for t in texts]]

    return map_texts(df, text, f"`{output}` {FINDINGS}", prepare, keep_text)


def redact(df: DataFrame, text: str = "text", mark: str = "[secret]") -> DataFrame:
    """Replace every finding, overlapping ones together, by a mark.

    Other texts, nulls included, stay as they are.
    """

    def prepare():
        automaton = _automaton()

        def clean(value: str) -> str:
            parts, done = [], 0
            for span in find_secrets(value, automaton):
                if span["start"] >= done:
                    parts += [value[done : span["start"]], mark]
                done = max(done, span["end"])
            return "".join([*parts, value[done:]])

        return lambda texts: [[clean(t) for t in texts]]

    from pyspark.sql import functions as F

    cleaned = map_texts(df, text, "__clean string", prepare)
    value = F.when(F.col(text).isNotNull(), F.col("__clean"))
    return cleaned.withColumn(text, value).select(*df.columns)


def _automaton():
    import ahocorasick

    automaton = ahocorasick.Automaton()
    for word in KEYWORDS:
        automaton.add_word(word, word)
    automaton.make_automaton()
    return automaton
