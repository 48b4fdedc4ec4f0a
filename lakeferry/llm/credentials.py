"""Detect credentials in text, pairing parts that are only significant in combination.

A credential has up to three parts: an identifier, a secret and an endpoint. Strong candidates are
high-confidence matches and are always reported. Weak candidates, such as a username, a short
password or a host, are common, so they are reported only near a complementary part in the same
scope. A secret pairs with an identifier or an endpoint, and vice versa.
"""

import re
from bisect import bisect_right
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from lakeferry.functions.columns import ColumnOrName, floor_div
from lakeferry.llm.steps import select_keyed_texts, stored, make_text_udf

IDENTIFIER = "identifier"
SECRET = "secret"
ENDPOINT = "endpoint"
MAX_PAIR_DISTANCE = 256

# A scope is a paragraph, or a section of a configuration file.
_SCOPE_BREAK = re.compile(
    r"\n[ \t\r]*\n|^\[[^\]\[\n]+\][ \t\r]*$|^---[ \t\r]*$", re.MULTILINE
)
_CANDIDATE_TYPE = pa.struct(
    {
        "kind": pa.string(),
        "part": pa.string(),
        "strong": pa.bool_(),
        "scope": pa.int32(),
        "start": pa.int32(),
        "end": pa.int32(),
    }
)


@dataclass(frozen=True)
class Detector:
    """A regex, valid in both Python and RE2, whose leftmost matches are credential candidates.

    A match is accepted if its `value` group (or the full match, if there is no such group) has a
    length in `lengths` and matches every pattern in `needs`. A `bare` detector recognises a value
    by its format alone. Overlapping weak matches of other parts take precedence over it, so that a
    long URL is not treated as both an endpoint and a secret.
    """

    kind: str
    part: str
    pattern: str
    strong: bool = False
    lengths: range = range(1, 2**31)
    needs: tuple[str, ...] = ()
    bare: bool = False

    def spans(self, text: str) -> Iterator[tuple[int, int]]:
        for match in re.finditer(self.pattern, text, re.ASCII):
            value = match.groupdict().get("value", match[0])
            if len(value) in self.lengths and all(
                re.search(regex, value) for regex in self.needs
            ):
                yield match.span()


def _assignment_pattern(
    key_pattern: str, value_pattern: str = r"[A-Za-z0-9+/_.=-]+"
) -> str:
    return rf"""(?i:{key_pattern})["']?\x20*[:=]\x20*["']?(?P<value>{value_pattern})"""


_SECRET_NAMES = "password|passwd|secret|token|api_?key"
_PASS_NAMES = r"(?:\b|_)(?:pwd|pass|passphrase|pin)"
_USER_NAMES = r"\b(?:\w{0,32}_)?(?:user(?:_?name|_?id)?|login|uid|(?:account|client|key|app)_?s?id)"
_HOST_NAMES = r"\b(?:\w{0,32}_)?(?:host(?:name)?|server|endpoint)"
_MIXED_CHAR_CLASSES = ("[a-z]", "[A-Z]", "[0-9]")
_URL_START = r"\b[a-z][a-z0-9+]{1,15}://"
_URL_SIGNATURE = r"[?&](?i:sig|signature|x-amz-signature|key|auth)=[\w%+/=-]{16,}"
_AUTHORIZATION = _assignment_pattern(
    "authorization", r"(?i:basic|bearer)\x20+[\w+/.=~-]{8,}"
)
# The published token formats of GitHub, GitLab, Slack, Stripe and Google.
_ISSUED_TOKENS = (
    r"gh[opsru]_[A-Za-z0-9]{36,}",
    r"github_pat_\w{22,}",
    r"glpat-[\w-]{20,}",
    r"xox[abprs]-[0-9][A-Za-z0-9-]{16,}",
    r"[rs]k_live_[A-Za-z0-9]{16,}",
    r"AIza[\w-]{35}",
)
# The JWT structure (header, claims, signature) is checked after matching to avoid backtracking.
_WEB_TOKEN = r"\beyJ[\w-]{8,}(?:\.[\w-]+)*"
_THREE_SECTIONS = r"^[\w-]+\.eyJ[\w-]+\.[\w-]"
# Matches a PEM block, even if it is truncated or its line breaks are escaped, as in JSON.
_KEY_LABEL = "[A-Z ]{0,16}PRIVATE KEY-----"
_KEY_BREAK = r"(?:\s|\\[nr])+"
_PRIVATE_KEY = (
    rf"-----BEGIN {_KEY_LABEL}(?:{_KEY_BREAK}[A-Za-z0-9+/=]{{32,}})+"
    rf"(?:{_KEY_BREAK}(?:[A-Za-z0-9+/=]+{_KEY_BREAK})?-----END {_KEY_LABEL})?"
)

DETECTORS = (
    Detector(
        "assign",
        SECRET,
        _assignment_pattern(_SECRET_NAMES),
        strong=True,
        lengths=range(8, 2**31),
    ),
    Detector("access", IDENTIFIER, r"AKIA[A-Z0-9]{12,}", strong=True),
    Detector("hex", SECRET, r"[0-9a-f]{32,}", strong=True),
    Detector("url_password", SECRET, _URL_START + r"[^\s:/@]+:[^\s/@]+@", strong=True),
    Detector("issued_token", SECRET, rf"\b(?:{'|'.join(_ISSUED_TOKENS)})", strong=True),
    Detector("web_token", SECRET, _WEB_TOKEN, strong=True, needs=(_THREE_SECTIONS,)),
    Detector("private_key", SECRET, _PRIVATE_KEY, strong=True),
    Detector("authorization", SECRET, _AUTHORIZATION),
    Detector("url_signature", SECRET, _URL_SIGNATURE),
    Detector(
        "short_secret", SECRET, _assignment_pattern(_SECRET_NAMES), lengths=range(3, 8)
    ),
    Detector("passphrase", SECRET, _assignment_pattern(_PASS_NAMES, r"""[^\s"';,]+""")),
    Detector(
        "key_material",
        SECRET,
        r"[A-Za-z0-9+/]{32,}={0,2}",
        needs=_MIXED_CHAR_CLASSES,
        bare=True,
    ),
    Detector("user", IDENTIFIER, _assignment_pattern(_USER_NAMES, r"[A-Za-z0-9_.@-]+")),
    Detector("url", ENDPOINT, _URL_START + r"""[^\s"'<>]*[^\s"'<>.,;)]"""),
    Detector(
        "host",
        ENDPOINT,
        _assignment_pattern(_HOST_NAMES, r"[A-Za-z0-9_.-]+(?::[0-9]{2,5})?"),
    ),
    Detector("address", ENDPOINT, r"\b(?:[0-9]{1,3}\.){3}[0-9]{1,3}:[0-9]{2,5}\b"),
)


def find_credentials(
    docs: DataFrame,
    detectors: Sequence[Detector] = DETECTORS,
    max_distance: int = MAX_PAIR_DISTANCE,
) -> DataFrame:
    """Return one row per finding, with `doc_id`, `kind`, `part`, `strong`, `start` and `end`.

    Each `text` is scanned in full. Offsets are in code points and `end` is exclusive. Parts are
    paired if they are at most `max_distance` code points apart. Null texts, empty texts and an
    empty input produce no findings. Duplicate rows are reported once, parts from different texts
    with the same id are never paired, and a null id is treated like any other id. Other columns
    are ignored.
    """
    detected = select_keyed_texts(docs).select(
        "key", F.inline(_find_candidates("text", detectors))
    )
    candidates = stored(detected)
    paired = _filter_near_complement(
        candidates.where(~F.col("strong")), candidates, max_distance
    )
    findings = candidates.where("strong").unionByName(paired).distinct()
    return findings.select("key.doc_id", "kind", "part", "strong", "start", "end")


def _find_candidates(text: ColumnOrName, detectors: Sequence[Detector]) -> Column:
    """Locate candidates in Python, using an RE2 prefilter to skip the many texts with no match."""
    combined_pattern = "|".join(d.pattern.replace("?P<value>", "?:") for d in detectors)

    def scan_text(text: str) -> list[tuple]:
        breaks = [match.start() for match in _SCOPE_BREAK.finditer(text)]
        return [
            (
                detector.kind,
                detector.part,
                detector.strong,
                bisect_right(breaks, start),
                start,
                end,
            )
            for detector, start, end in _matches(text, detectors)
        ]

    def scan_batch(texts: pa.Array) -> pa.Array:
        has_match = pc.match_substring_regex(texts, combined_pattern).to_pylist()
        candidates = (
            scan_text(texts[i].as_py()) if hit else []
            for i, hit in enumerate(has_match)
        )
        return pa.array(candidates, pa.list_(_CANDIDATE_TYPE))

    return make_text_udf(
        scan_batch, from_arrow_type(pa.list_(_CANDIDATE_TYPE)).simpleString()
    )(text)


def _matches(
    text: str, detectors: Sequence[Detector]
) -> list[tuple[Detector, int, int]]:
    """Return all matches except `bare` ones that overlap a weak match of another part."""
    matches = [
        (detector, *span) for detector in detectors for span in detector.spans(text)
    ]
    masks = {
        part: bytearray(len(text)) for part in {d.part for d, _, _ in matches if d.bare}
    }
    for part, exclusion_mask in masks.items():
        for detector, start, end in matches:
            if detector.part != part and not detector.strong:
                exclusion_mask[start:end] = b"\1" * (end - start)
    return [
        (d, *span)
        for d, *span in matches
        if not d.bare or masks[d.part].find(1, *span) < 0
    ]


def _filter_near_complement(
    weak_candidates: DataFrame, candidates: DataFrame, max_distance: int
) -> DataFrame:
    """Keep the weak candidates that are near a complementary part in the same scope.

    Uses an interval semi-join on bins of `max_distance` code points, each with few candidates.
    """

    def explode_bins(start: Column, end: Column) -> Column:
        bin_width = max(max_distance, 1)
        return F.explode(
            F.sequence(floor_div(start, bin_width), floor_div(end, bin_width))
        )

    start = F.col("start")
    end = F.col("end")
    is_secret = F.col("part") == SECRET
    binned_weak = weak_candidates.withColumn("bin", explode_bins(start, end))
    complements = candidates.select(
        F.struct("key", "scope", ~is_secret).alias("serves"),
        (start - max_distance).alias("low"),
        (end + max_distance).alias("high"),
        explode_bins(start - max_distance, end + max_distance).alias("reached_bin"),
    )
    in_same_bin = (F.struct("key", "scope", is_secret) == F.col("serves")) & (
        F.col("bin") == F.col("reached_bin")
    )
    overlaps = (start <= F.col("high")) & (end >= F.col("low"))
    return binned_weak.join(complements, in_same_bin & overlaps, "left_semi").drop(
        "bin"
    )
