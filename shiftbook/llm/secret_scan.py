"""Credential detection and redaction using regex candidates and a random forest classifier.

Each text is split into candidates and the gaps between them, and every candidate is scored within
its own row. Only Spark expressions are used, and no text is shuffled.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_join,
    arrays_zip,
    coalesce,
    col,
    concat,
    explode,
    expr,
    floor,
    get,
    greatest,
    inline,
    least,
    left,
    lit,
    log2,
    regexp_count,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    right,
    sequence,
    size,
    split,
    struct,
    transform,
    when,
    zip_with,
)

from shiftbook.functions.values import coalesce_zero
from shiftbook.llm.forest import Forest, train_forest
from shiftbook.llm.passthrough import given, restore_columns, stash_columns
from shiftbook.llm.text import null_to_empty
from shiftbook.operators.frames import evaluate_once
from shiftbook.sources.namespace import sql_text
from shiftbook.sources.scratch import materialize, materialize_and_measure

_SECRET_NAME_PATTERN = (
    r"(?i:(?=[acpkst])(?:pass(?:word|wd|phrase)|pwd|secret|token|key|credential|auth))"
)
_ASSIGNMENT_PATTERN = (
    _SECRET_NAME_PATTERN
    + r"""\w{0,20}+["']?[ \t]{0,3}+(?::=|=>|[:=])[ \t]{0,3}+["'`]?+"""
)
# Key prefixes of well-known services, taken from their documentation.
_ISSUER_PREFIX_PATTERN = (
    r"(?:AKIA|ASIA|AIza|gh[opsu]_|github_pat_|glpat-|xox[abps]-|[rs]k_live_|npm_|eyJ)"
)

# An armoured key spans everything between its BEGIN and END lines, including headers and checksum.
# A truncated key has no END line, so the match stops where its headers and Base64 data end.
_BEGIN, _END = "----[- ]BEGIN ", "----[- ]END "
_KEY_BODY_PATTERN = rf"(?:[^\s-]++|(?!{_BEGIN}|{_END})-|\s++(?!{_END}))++(?=\s*+{_END})"
_TRUNCATED_KEY_PATTERN = r"(?:[\w-]++: [^\n]*+\s++)*+[A-Za-z0-9+/=\s\\]{32,}+"
# A quoted value matches any content up to its closing quote, which must be on the same line.
_QUOTED_VALUE_PATTERN = "|".join(
    rf"(?<={quote})(?:[^{quote}\\\n]|\\.){{6,}}+(?={quote})" for quote in "\"'`"
)

# Maps each candidate kind to its (prefix pattern, value pattern).
PATTERNS_BY_KIND = {
    "private_key": (
        rf"{_BEGIN}[A-Z0-9 ]{{0,20}}PRIVATE KEY(?: BLOCK)?[- ]----\s*+",
        f"(?:{_KEY_BODY_PATTERN}|{_TRUNCATED_KEY_PATTERN})",
    ),
    "bearer": (r"(?i:(?:authorization: )?bearer) ", r"[\w.+/=~-]{12,}+"),
    "assignment": (
        _ASSIGNMENT_PATTERN,
        rf"""(?:{_QUOTED_VALUE_PATTERN}|[^\s"'`,;]{{6,}}+)""",
    ),
    "url": (r"://[^\s:/@]{1,64}+:", r"[^\s@/]{3,256}+(?=@)"),
    "bare": (
        "",
        rf"(?<![\w+/-])(?=[\w+/-]{{16}})(?={_ISSUER_PREFIX_PATTERN}|[A-Za-z_+/-]*+[0-9])"
        rf"(?![\w-]{{0,60}}?{_ASSIGNMENT_PATTERN}[^\s=])[\w+/-]++(?:\.[\w-]{{10,}}+){{0,2}}(?:=++(?!\w))?",
    ),
}
_CANDIDATE_PATTERN = "|".join(
    prefix + value for prefix, value in PATTERNS_BY_KIND.values()
)
_PREFIX_PATTERN = (
    "^(?:" + "|".join(prefix for prefix, _ in PATTERNS_BY_KIND.values()) + ")"
)
_CONTEXT_CHARS = 40

_BENIGN_WORD_PATTERN = (
    r"(?i)(?<![a-z])(?:sha\d*|md5|hash|digest|checksum|commit|etag|u?u?id|example)\b"
)
_PASSWORD_NAME_PATTERN = r"(?i)pass|pwd|secret"
_SAMPLE_PATH_PATTERN = r"(?i)test|example|sample|fixture|mock|docs?\b|readme"
_CONFIG_PATH_PATTERN = r"(?i)\benv\b|conf|setting|secret|credential|deploy|prod"

# Words used as credential placeholders or names in code and documentation.
PLACEHOLDER_WORDS = (
    "access account admin change client config default dummy environ example field here insert "
    "none null password placeholder redacted replace request required sample secret self settings "
    "string test token undefined user value your"
).split()
_PLACEHOLDER_PATTERN = rf"(?i)(?<![a-z])(?:{'|'.join(PLACEHOLDER_WORDS)})(?![a-z])"


@dataclass(frozen=True)
class SecretScanner:
    """A trained forest and its dictionary. Candidates scoring at least ``threshold`` are secrets.

    Null or empty text has no candidates, and a null path is treated as empty. Very long texts,
    duplicate rows and null ids are scanned normally. Empty input returns no rows.
    """

    forest: Forest
    dictionary: tuple[str, ...]
    threshold: float = 0.5

    def findings(self, docs: DataFrame, path_col: str = "source") -> DataFrame:
        """Return each candidate's ``doc_id``, ``kind``, ``start``, ``length`` and prediction.

        The matched value is not included. Positions are zero-based code point offsets. Other input
        columns are ignored.
        """

        def length_with_gap(item: Column) -> Column:
            return (
                item["gap"] + F.length(item["lead"]) + F.length(item["value"])
            ).cast("long")

        end_offsets = _prefix_sums(transform("candidates", length_with_gap)).alias(
            "stops"
        )
        exploded = inline(arrays_zip("candidates", "chances", end_offsets))
        candidate = col("candidates")
        probability = col("chances")
        kinds = (
            when(candidate["lead"].rlike(f"^{patterns[0]}"), kind)
            for kind, patterns in PATTERNS_BY_KIND.items()
        )
        length = F.length(candidate["value"]).cast("long")
        return (
            self._judged(docs, path_col)
            .select(given("doc_id").alias("doc_id"), exploded)
            .select(
                "doc_id",
                coalesce(*kinds).alias("kind"),
                (col("stops") - length).alias("start"),
                length.alias("length"),
                probability.alias("probability"),
                (probability >= self.threshold).alias("is_secret"),
            )
        )

    def redact(
        self, docs: DataFrame, path_col: str = "source", mask: str = "[REDACTED]"
    ) -> DataFrame:
        """Mask the secrets in each row's ``text`` and count them in ``n_secrets``.

        Other columns pass through unchanged. An existing ``n_secrets`` column is overwritten.
        """

        def redact_candidate(found: Column, index: Column) -> Column:
            is_secret = col("chances")[index] >= self.threshold
            value = when(is_secret, mask).otherwise(found["value"])
            return concat(found["lead"], value, col("gaps")[index + 1])

        text = concat(
            col("gaps")[0], array_join(transform("candidates", redact_candidate), "")
        )
        count = size(
            F.filter("chances", lambda probability: probability >= self.threshold)
        )
        return restore_columns(
            self._judged(docs, path_col), text=text, n_secrets=count.cast("long")
        )

    def _judged(self, docs: DataFrame, path_col: str) -> DataFrame:
        df = evaluate_once(
            _extract_candidates(docs, path_col),
            features=_candidate_feature_vectors(self.dictionary),
        )
        return evaluate_once(df, chances=self.forest.probabilities("features"))


def candidates(docs: DataFrame, path_col: str = "source") -> DataFrame:
    """Return one row per candidate, with ``doc_id`` and the fields needed for manual labelling."""
    doc_id = given("doc_id").alias("doc_id")
    return (
        _extract_candidates(docs, path_col)
        .select(doc_id, inline("candidates"))
        .drop("gap")
    )


def train_scanner(
    findings: DataFrame,
    dictionary: Sequence[str],
    *,
    trees: int = 24,
    depth: int = 9,
    seed: int = 0,
) -> SecretScanner:
    """Train a scanner on ``candidates`` rows labelled with ``is_secret``, skipping null labels."""
    dictionary = tuple(sorted({*dictionary, *PLACEHOLDER_WORDS}))
    field_names = ("value", "lead", "before", "after", "path")
    candidate = struct(*(null_to_empty(name).alias(name) for name in field_names))
    examples = materialize(
        findings.select(
            array(candidate).alias("candidates"), col("is_secret").alias("label")
        )
        .dropna(subset="label")
        .select(_candidate_feature_vectors(dictionary)[0].alias("features"), "label")
    )
    if examples.isEmpty():
        raise ValueError("There are no labelled findings to learn from.")
    return SecretScanner(train_forest(examples, trees, depth, seed), dictionary)


def build_dictionary(docs: DataFrame, max_words: int = 10_000) -> list[str]:
    """Build a dictionary of the corpus's common lowercase words of 4-20 letters, in any language.

    A word is included if its relative frequency among such words is at least ``1 / max_words``,
    which caps the dictionary at ``max_words`` entries.
    """
    words = regexp_extract_all("text", lit(r"(?<!\S)\p{Ll}{4,20}+(?!\S)"), 0)
    counts = docs.select(explode(words).alias("word")).groupBy("word").count()
    counts, total = materialize_and_measure(counts, F.sum("count"))
    return sorted(
        row.word for row in counts.filter(col("count") * max_words >= total).collect()
    )


def _extract_candidates(docs: DataFrame, path_col: str) -> DataFrame:
    """Extract each row's ``candidates`` and the text ``gaps`` before, between and after them."""
    text, gaps = given("text"), col("gaps")
    df = stash_columns(docs, null_to_empty(col(path_col).cast("string")).alias("path"))
    df = evaluate_once(
        df, matches=regexp_extract_all(null_to_empty(text), lit(_CANDIDATE_PATTERN), 0)
    )
    gap_texts = when(size("matches") > 0, split(text, _CANDIDATE_PATTERN)).otherwise(
        array(text)
    )

    def build_candidate(match: Column, index: Column) -> Column:
        return struct(
            regexp_replace(match, _PREFIX_PATTERN, "").alias("value"),
            regexp_extract(match, _PREFIX_PATTERN, 0).alias("lead"),
            right(gaps[index], lit(_CONTEXT_CHARS)).alias("before"),
            left(gaps[index + 1], lit(_CONTEXT_CHARS)).alias("after"),
            col("path").alias("path"),
            F.length(gaps[index]).alias("gap"),
        )

    df = evaluate_once(df, gaps=gap_texts)
    return evaluate_once(df, candidates=transform("matches", build_candidate))


def _prefix_sums(values: Column) -> Column:
    """Compute inclusive prefix sums in O(n log n) by doubling the stride on each pass."""

    def scan_step(sums: Column, power: Column) -> Column:
        stride = F.pow(2, power).cast("int")
        return transform(
            sums, lambda x, index: x + coalesce_zero(get(sums, index - stride))
        )

    max_power = floor(log2(greatest(size(values), lit(1))))
    return aggregate(sequence(lit(0), max_power), values, scan_step)


def _candidate_feature_vectors(dictionary: Sequence[str]) -> Column:
    """Build a feature vector for each of a row's ``candidates``."""
    dictionary_ngrams = sorted(
        {word[i : i + 4] for word in dictionary for i in range(len(word) - 3)}
    )
    # Use a SQL string so that the long IN list is sent to Spark in a single call.
    ngrams_sql = r"regexp_extract_all(lower(found.value), r'(?=(\p{L}{4}))', 1)"
    count_sql = f"size(filter({ngrams_sql}, quad -> quad IN ({', '.join(map(sql_text, dictionary_ngrams))})))"
    return zip_with(
        "candidates",
        expr(f"transform(candidates, found -> {count_sql})"),
        _feature_vector,
    )


def _feature_vector(found: Column, known_quads: Column) -> Column:
    value = found["value"]
    prefix = found["lead"]
    path = found["path"]
    length = greatest(F.length(value), lit(1))

    def matches_per_char(pattern: str) -> Column:
        return regexp_count(value, lit(pattern)) / length

    distinct_chars = array_distinct(regexp_extract_all(value, lit("."), 0))
    features = {
        "length": length,
        "transitions": matches_per_char("[a-z]+|[A-Z]+|[0-9]+|[^a-zA-Z0-9]+"),
        "letter-digit transitions": matches_per_char(
            "[a-zA-Z](?=[0-9])|[0-9](?=[a-zA-Z])"
        ),
        "doubled characters": matches_per_char(r"(.)(?=\1)"),
        "digits": matches_per_char("[0-9]"),
        "separators": matches_per_char("[-_./]"),
        "variety": size(distinct_chars) / least(length, lit(16)),
        "dictionary coverage": known_quads / length,
        "known issuer": value.rlike(f"^{_ISSUER_PREFIX_PATTERN}"),
        "reference": value.rlike(r"^[$<{\[%]|^ ?[+,] |[a-z]\(.*\)$|\($"),
        "words": regexp_count(value, lit(r"\S+")),
        "placeholder word": value.rlike(_PLACEHOLDER_PATTERN),
        "has a lead": prefix != "",
        "armoured length": when(prefix.startswith("----"), length).otherwise(0),
        "named as a password": prefix.rlike(_PASSWORD_NAME_PATTERN),
        "secret word before": concat(found["before"], prefix).rlike(
            rf"(?i)bearer|{_SECRET_NAME_PATTERN}"
        ),
        "harmless word before": found["before"].rlike(_BENIGN_WORD_PATTERN),
        "harmless word after": found["after"].rlike(_BENIGN_WORD_PATTERN),
        "sample path": path.rlike(_SAMPLE_PATH_PATTERN),
        "settings path": path.rlike(_CONFIG_PATH_PATTERN),
    }
    return array(*(feature.cast("double") for feature in features.values()))
