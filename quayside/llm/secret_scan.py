"""Secrets in text: known formats, and strings too random to be anything but keys.

A string without spaces is a candidate from 20 characters on. Its characters tell its
likely encoding (hexadecimal or alphanumeric in either letter case, base32, base64), and
three tests compare it with random characters of that alphabet: a chi-squared test of equal
shares, a test of the number of runs above and below the middle of the alphabet, and
the correlation of each character with the next.

A random string passes, but so does some ordinary text by chance, the shorter the
oftener. How uneven ordinary text is gets measured on the words of the whole corpus,
joined as in identifiers, so that it stays the same however many candidates are keys.
That gives each candidate the chance of ordinary text of its length looking as even;
the accepted candidates keep the share of false discoveries below a limit
(Benjamini-Hochberg, with weights that favour lengths at which the tests can tell).

Positions count characters (code points) from 0; ends are exclusive.
"""

from __future__ import annotations

import hashlib
import math
import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.sinks.stores import new_run_folder, write_and_reread

KINDS = ("assign", "access", "hex")
RANDOM = "random"
_ASSIGN = re.compile(
    r"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII
)
_ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
_HEX = re.compile(r"[0-9a-f]{24,}")
LEAST_CHARACTERS = 20
_CANDIDATE = re.compile(rf"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{{{LEAST_CHARACTERS},}}=*")

# Encodings from the smallest alphabet to the largest, each in the order of its digits.
_HEX_DIGITS = "0123456789abcdef"
_BASE32 = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
_ALPHANUMERIC = "0123456789abcdefghijklmnopqrstuvwxyz"
_BASE64 = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/"
ALPHABETS = (_HEX_DIGITS, _HEX_DIGITS.upper(), _BASE32, _ALPHANUMERIC, _ALPHANUMERIC.upper(), _BASE64)
_PLACES = [{c: i for i, c in enumerate(a)} | ({"-": 62, "_": 63} if len(a) == 64 else {}) for a in ALPHABETS]

_CODES = [np.array([ord(c) for c in places]) for places in _PLACES]

# Whole words in which ordinary text is measured, and a text for corpora without any.
_WORD = re.compile(r"(?<![A-Za-z0-9+/_=-])[A-Za-z]{2,19}(?![A-Za-z0-9+/_=-])")
_LEAST_MEASURED_WORDS = 30
_PLAIN_TEXT = (
    "Every morning the harbour master reads the list of ships that are due, notes which of them carry grain or timber, "
    "and tells the crews where to moor. Later in the day he walks along the quay to see whether the goods have been "
    "counted, what was left on board and who still has to sign for it before the evening tide."
)
_SPANS = "array<struct<start:bigint,end:bigint,kind:string>>"
_BINS = 2000  # of the log of a p-value, 40 to a factor of ten


def known_secrets(text: str) -> list[tuple[int, int, int]]:
    """``(start, kind number, end)`` of the known formats, in order."""
    found = []
    if ":" in text or "=" in text:
        found += [(m.start(), 0, m.end()) for m in _ASSIGN.finditer(text) if len(m[1]) >= 6]
    if "AKIA" in text:
        found += [(m.start(), 1, m.end()) for m in _ACCESS.finditer(text)]
    found += [(m.start(), 2, m.end()) for m in _HEX.finditer(text)]
    return sorted(found)


def _spans(found: list[tuple[int, int, int]]) -> list[dict]:
    return [{"start": start, "end": end, "kind": KINDS[kind]} for start, kind, end in found]


def _two_sided(z: float) -> float:
    return math.erfc(abs(z) / math.sqrt(2))


def test_randomness(string: str) -> tuple[int, int, float, float]:
    """``(encoding, length, chi-squared, p)``; ``p`` is the smaller one of the runs and correlation tests."""
    body = string.rstrip("=")
    encoding = next(i for i, places in enumerate(_PLACES) if i == len(_PLACES) - 1 or all(map(places.__contains__, body)))
    size, n = len(ALPHABETS[encoding]), len(body)
    digits = np.array([_PLACES[encoding][c] for c in body])
    squares = float((np.bincount(digits, minlength=size) ** 2).sum())
    high = digits >= size / 2
    ups = int(high.sum())
    expected = 1 + 2 * ups * (n - ups) / n
    spread = math.sqrt(max(1e-9, (expected - 1) * (expected - 2) / (n - 1)))
    runs = (1 + int((high[1:] != high[:-1]).sum()) - expected) / spread if 0 < ups < n else 99.0
    level = digits - digits.mean()
    serial = float((level[1:] @ level[:-1]) / max(1e-9, level @ level)) * math.sqrt(n)
    return encoding, n, squares * size / n - n, min(_two_sided(runs), _two_sided(serial))


def ordinary_unevenness(text: str) -> list[float] | None:
    """What each character of the whole text's words adds to chi-squared, for each alphabet; null for less than a few lines.

    The words are joined as in identifiers: in the alphabet's letter case, or each with
    a capital where it has both. Characters outside the alphabet are left out.
    """
    words = _WORD.findall(text)
    if len(words) < _LEAST_MEASURED_WORDS:
        return None
    joined, found = "".join(map(str.capitalize, words)), []
    letters = np.bincount(np.frombuffer(joined.encode(), np.uint8), minlength=128)
    either = letters.copy()  # in either letter case
    either[65:91] += letters[97:123]
    either[97:123] = either[65:91]
    for alphabet, codes in zip(ALPHABETS, _CODES):
        counts = (letters if len(alphabet) == 64 else either)[codes]
        n = max(2, int(counts.sum()))
        found.append(float(len(alphabet) * (counts * (counts - 1)).sum() / (n * (n - 1)) - 1))
    return found


def tested_strings(text: str) -> list[dict]:
    """The candidates of a text with their tests."""
    tests = []
    for m in _CANDIDATE.finditer(text):
        # A single letter case without digits is a word, however long, and digits alone are a number.
        if not m[0].isdigit() and (not m[0].isalpha() or not (m[0][1:].islower() or m[0].isupper())):
            encoding, n, chi2, p = test_randomness(m[0])
            tests.append({"start": m.start(), "end": m.end(), "encoding": encoding, "n": n, "chi2": chi2, "p": p})
    return tests


def _scan(docs: DataFrame) -> DataFrame:
    """``doc_id, known, tests, ordinary``: the spans of known formats, every candidate's tests, and the words' unevenness."""

    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = [
                (doc_id, _spans(known_secrets(text)), tested_strings(text), ordinary_unevenness(text))
                for doc_id, text in zip(batch["doc_id"], batch["text"])
            ]
            yield pd.DataFrame(rows, columns=["doc_id", "known", "tests", "ordinary"]).astype({"doc_id": "Int64"})

    rows = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    return rows.mapInPandas(
        scan,
        f"doc_id bigint, known {_SPANS}, "
        "tests array<struct<start:bigint,end:bigint,encoding:int,n:int,chi2:double,p:double>>, ordinary array<double>",
    )


def chance_of_text(chi2: np.ndarray, n: np.ndarray, size: np.ndarray, unevenness: np.ndarray) -> np.ndarray:
    """Chance of ordinary text of ``n`` characters being at most this uneven over an alphabet.

    ``unevenness`` is what each character of ordinary text adds to the statistic; the
    noncentral chi-squared distribution that follows is taken by its mean and variance.
    """
    mean, variance = size - 1 + n * unevenness, 2 * (size - 1) + 4 * n * unevenness
    return np.array([0.5 * math.erfc(-z / math.sqrt(2)) for z in np.atleast_1d((chi2 - mean) / np.sqrt(variance))])


def _bins(tests: pd.DataFrame, unevenness: dict[int, float]) -> np.ndarray:
    """Bins of the candidates' weighted p-values, the smallest first."""
    size = tests["encoding"].map(lambda e: len(ALPHABETS[e])).to_numpy(float)
    uneven, n = tests["encoding"].map(unevenness).to_numpy(float), tests["n"].to_numpy(float)
    # Power: how far random text lies from ordinary text of this length, in deviations.
    power = n * uneven / np.sqrt(2 * (size - 1) + 4 * n * uneven)
    weight = np.clip(power / 3, 0.01, 2)
    chance = np.maximum(chance_of_text(tests["chi2"].to_numpy(), n, size, uneven) / weight, 1e-300)
    return np.clip(np.ceil(40 * np.log10(np.minimum(chance, 1))) + _BINS - 1, 0, _BINS - 1).astype(np.int64)


@dataclass
class RandomnessRule:
    """Which tested strings count as secrets: those in a bin up to ``limit``, with ``p`` of ``consistent`` or more."""

    unevenness: dict[int, float]
    limit: int
    consistent: float

    def accept(self, tests: list[dict], known: list[dict]) -> list[dict]:
        """Spans of the accepted strings that overlap no known secret."""
        if not len(tests):
            return []
        rows = pd.DataFrame(list(tests))
        rows = rows[(rows["p"] >= self.consistent) & (_bins(rows, self.unevenness) <= self.limit)]
        return [
            {"start": a, "end": b, "kind": RANDOM}
            for a, b in zip(rows["start"], rows["end"])
            if not any(a < s["end"] and s["start"] < b for s in known)
        ]


def learn_rule(scanned: DataFrame, false_discoveries: float, consistent: float) -> RandomnessRule:
    """The rule that keeps false discoveries among all ``tests`` of a scanned corpus below a share."""
    medians = [F.percentile_approx(F.col("ordinary")[e], 0.5) for e in range(len(ALPHABETS))]
    measured = scanned.agg(*medians).first()
    unevenness = {e: max(0.0, own if measured[e] is None else measured[e]) for e, own in enumerate(ordinary_unevenness(_PLAIN_TEXT))}
    tests = scanned.select(F.inline("tests"))

    @F.pandas_udf("int")
    def binned(encoding: pd.Series, n: pd.Series, chi2: pd.Series) -> pd.Series:
        return pd.Series(_bins(pd.DataFrame({"encoding": encoding, "n": n, "chi2": chi2}), unevenness).astype(np.int32))

    usable = F.count_if(F.col("p") >= consistent).alias("usable")
    bins = tests.groupBy(binned("encoding", "n", "chi2").alias("bin")).agg(F.count("*").alias("n"), usable).collect()
    total, limit, accepted = sum(r["n"] for r in bins), -1, 0
    for row in sorted(bins):
        accepted += row["usable"]
        if total * 10 ** ((row["bin"] - _BINS + 1) / 40) <= false_discoveries * accepted:
            limit = row["bin"]
    return RandomnessRule(unevenness, limit, consistent)


def scan_secrets(docs: DataFrame, false_discoveries: float = 0.01, consistent: float = 0.01) -> DataFrame:
    """Secrets in every whole text of ``docs`` (``doc_id``, ``text``), a row for each document.

    Returns ``doc_id``; ``known``, the matches of known formats, and ``random``, the
    strings that the tests accept and that overlap no known one, as arrays of ``start,
    end, kind``. At most the share ``false_discoveries`` of accepted strings should be
    ordinary text; runs and correlations must each have a p-value of ``consistent`` or
    more. A null or empty text has none. Null and repeated ids are carried along;
    other columns are ignored.
    """
    scanned = write_and_reread(_scan(docs), f"{new_run_folder(docs.sparkSession, 'secrets')}/tests")
    rule = learn_rule(scanned, false_discoveries, consistent)

    @F.pandas_udf(_SPANS)
    def accepted(tests: pd.Series, known: pd.Series) -> pd.Series:
        return pd.Series([rule.accept(own, spans) for own, spans in zip(tests, known)])

    return scanned.select("doc_id", "known", accepted("tests", "known").alias("random"))


def mask_secrets(docs: DataFrame, mask: str = "[secret]", false_discoveries: float = 0.01, consistent: float = 0.01) -> DataFrame:
    """``docs`` with every secret in ``text`` replaced by ``mask``, overlapping ones by a single one.

    All rows and columns are kept; a null text stays null.
    """
    tested = docs.select(F.lit(None).cast("bigint").alias("doc_id"), "text")
    scanned = write_and_reread(_scan(tested).select("tests", "ordinary"), f"{new_run_folder(docs.sparkSession, 'secrets')}/tests")
    rule = learn_rule(scanned, false_discoveries, consistent)

    def masked(text: str | None) -> str | None:
        if text is None:
            return None
        known = _spans(known_secrets(text))
        parts, at = [], 0
        for span in sorted([*known, *rule.accept(tested_strings(text), known)], key=lambda s: s["start"]):
            if span["start"] >= at:
                parts += [text[at : span["start"]], mask]
            at = max(at, span["end"])
        return "".join([*parts, text[at:]])

    @F.pandas_udf("string")
    def mask_all(texts: pd.Series) -> pd.Series:
        return texts.map(masked)

    return docs.withColumn("text", mask_all("text"))


def secret_summary(found: DataFrame) -> DataFrame:
    """Counts of each known format, and the spans as strings of ``kind:start:end``, joined by commas."""

    def joined(spans) -> str:
        return ",".join(f"{s['kind']}:{s['start']}:{s['end']}" for s in spans)

    @F.pandas_udf("n_assign bigint, n_access bigint, n_hex bigint, base_sha256 string, spans string")
    def summary(known: pd.Series, random: pd.Series) -> pd.DataFrame:
        rows = []
        for base, more in zip(known, random):
            kinds = [s["kind"] for s in base]
            both = sorted([*base, *more], key=lambda s: (s["start"], (*KINDS, RANDOM).index(s["kind"])))
            rows.append((*(kinds.count(k) for k in KINDS), hashlib.sha256(joined(base).encode()).hexdigest(), joined(both)))
        return pd.DataFrame(rows, columns=["n_assign", "n_access", "n_hex", "base_sha256", "spans"])

    return found.select("doc_id", summary("known", "random").alias("found")).select("doc_id", "found.*")
