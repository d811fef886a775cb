"""Synthetic labelled findings for bootstrapping a scanner without hand-labelled data.

Every value is derived from a hash of its row number, so none is a real credential. The examples are
extracted with the scanner's own patterns, so they have the same format as real findings.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    call_function,
    col,
    concat,
    concat_ws,
    elt,
    expr,
    initcap,
    left,
    lit,
    printf,
    regexp_replace,
    repeat,
    sha2,
    split,
    translate,
    unhex,
    upper,
    when,
)

from shiftbook.llm.secret_scan import (
    PLACEHOLDER_WORDS,
    SecretScanner,
    candidates,
    build_dictionary,
    train_scanner,
)
from shiftbook.sources.scratch import materialize

_ASSIGNMENT_TEMPLATES = (
    'token = "%s"',
    "password=%s",
    "api_key: %s",
    "CLIENT_SECRET='%s'",
    '"auth_token": "%s"',
    "Authorization: Bearer %s",
    "postgres://app:%s@db.invalid/main",
)
_PROSE_TEMPLATES = ("the access token is %s", "use the secret %s", "with API key %s")
_IDENTIFIER_TEMPLATES = (
    "commit %s",
    "sha256 %s",
    "checksum: %s",
    "request id %s",
    "etag %s",
)
_BARE_TEMPLATES = ("%s",)
_QUOTED_TEMPLATES = (
    'password = "%s"',
    "passphrase: '%s'",
    '"secret": "%s"',
    "DB_PWD='%s'",
)
_METADATA_TEMPLATES = ('key: "%s"', '"author": "%s"', "keywords = '%s'")
_PRIVATE_KEY_TEMPLATES = (
    "-----BEGIN PRIVATE KEY-----\n%s\n-----END PRIVATE KEY-----",
    "-----BEGIN RSA PRIVATE KEY-----\n%s\n-----END RSA PRIVATE KEY-----",
    "-----BEGIN PGP PRIVATE KEY BLOCK-----\n\n%s\n-----END PGP PRIVATE KEY BLOCK-----",
)
_KEY_HEADERS = (
    "",
    "",
    "Proc-Type: 4,ENCRYPTED\nDEK-Info: AES-128-CBC,",
    "Version: 2\n\n",
)
_GENERIC_PATHS = (
    "",
    "web",
    "forum/thread",
    "src/main.py",
    "notes.txt",
    "wiki",
    "mail",
    "lib/io.c",
)


def train_default_scanner(
    docs: DataFrame, reviewed: DataFrame | None = None
) -> SecretScanner:
    """Train a scanner on synthetic findings, using the common words in ``docs`` as its dictionary.

    ``reviewed`` optionally adds rows from ``candidates`` that are labelled with ``is_secret``.
    """
    dictionary = build_dictionary(docs)
    findings = generate_synthetic_findings(docs.sparkSession, dictionary).drop("doc_id")
    if reviewed is not None:
        findings = findings.union(reviewed.select(*findings.columns))
    return train_scanner(findings, dictionary)


def generate_synthetic_findings(
    spark: SparkSession, dictionary: Sequence[str], count: int = 8000, seed: int = 0
) -> DataFrame:
    """Generate labelled candidates from ``count`` examples padded with dictionary words.

    Half of the examples are secrets.
    """
    rng = _RandomColumnGenerator(seed, [*dictionary, *PLACEHOLDER_WORDS])
    is_secret = col("doc_id") % 2 == 0
    positive, negative = (
        rng.one_of(
            *(printf(rng.text(templates), value) for templates, value in variants)
        )
        for variants in (_generate_secrets(rng), _generate_hard_negatives(rng))
    )
    example = when(is_secret, positive).otherwise(negative)
    text = concat_ws(" ", rng.word(), rng.word(), example, rng.word())
    indicative_paths = (
        "tests/data.py",
        "docs/readme",
        "deploy/prod.env",
        "conf/settings.yml",
    )
    path = when(
        is_secret,
        rng.text((*_GENERIC_PATHS, *indicative_paths, *indicative_paths[2:] * 2)),
    )
    path = path.otherwise(
        rng.text((*_GENERIC_PATHS, *indicative_paths, *indicative_paths[:2] * 2))
    )
    doc_ids = spark.range(count, numPartitions=4).toDF("doc_id")
    examples = materialize(doc_ids.withColumns({"text": text, "source": path}))
    return candidates(examples).withColumn("is_secret", is_secret)


class _RandomColumnGenerator:
    """Generates independent, deterministic pseudo-random columns."""

    def __init__(self, seed: int, words: Sequence[str]):
        self._seed = seed
        self._words = words
        self._throws = 0

    def number(self, low: int, high: int) -> Column:
        self._throws += 1
        hash_sql = f"xxhash64({self._seed:d}, {self._throws}, doc_id)"
        return expr(f"int({low} + pmod({hash_sql}, {high - low + 1}))")

    def one_of(self, *options: Column) -> Column:
        return elt(self.number(1, len(options)), *options)

    def text(self, options: Sequence[str]) -> Column:
        return split(lit("\t".join(options)), "\t")[self.number(0, len(options) - 1)]

    def joined(self, separators: Sequence[str], *parts: Column) -> Column:
        return call_function("concat_ws", self.text(separators), *parts)

    def word(self) -> Column:
        return self.text(self._words)

    def hexadecimal(self, min_length: int, max_length: int) -> Column:
        digest = sha2(self.number(0, 2**31 - 1).cast("string"), 512)
        return left(digest, self.number(min_length, max_length))

    def base64(
        self, min_length: int, max_length: int, exclude_pattern: str = r"\s"
    ) -> Column:
        encoded = regexp_replace(
            F.base64(unhex(self.hexadecimal(126, 126))), exclude_pattern, ""
        )
        return left(encoded, self.number(min_length, max_length))

    def alphanumeric(self, min_length: int, max_length: int) -> Column:
        return self.base64(min_length, max_length, r"\W")

    def phrase(self) -> Column:
        """Generate a phrase of two to six words, mixing dictionary words and random strings."""
        words = (
            self.one_of(self.word(), self.base64(2, 8, "[^a-z]")) for _ in range(6)
        )
        return array_join(F.slice(array(*words), 1, self.number(2, 6)), " ")


def _generate_secrets(
    rng: _RandomColumnGenerator,
) -> list[tuple[Sequence[str], Column]]:
    issuer_prefixes = ("ghp_", "xoxb-", "sk_live_", "AIza", "glpat-")
    jwt_parts = (concat(lit("eyJ"), rng.alphanumeric(20, 60)), rng.alphanumeric(30, 43))
    token_templates = (*_ASSIGNMENT_TEMPLATES, *_PROSE_TEMPLATES, *_BARE_TEMPLATES * 8)
    symbols = (rng.text(";,; !#(@$") for _ in range(3))
    punctuated = concat(
        *(part for symbol in symbols for part in (rng.alphanumeric(2, 7), symbol))
    )
    phrase = rng.phrase()
    key_body = repeat(concat(rng.base64(64, 64), lit("\n")), rng.number(0, 9))
    return [
        (_ASSIGNMENT_TEMPLATES, rng.hexadecimal(12, 32)),
        (_ASSIGNMENT_TEMPLATES + _PROSE_TEMPLATES, rng.hexadecimal(32, 64)),
        (_ASSIGNMENT_TEMPLATES, upper(rng.hexadecimal(16, 64))),
        (_ASSIGNMENT_TEMPLATES, rng.alphanumeric(10, 48)),
        (_ASSIGNMENT_TEMPLATES + _PROSE_TEMPLATES, rng.base64(24, 64)),
        (
            _ASSIGNMENT_TEMPLATES,
            concat(rng.alphanumeric(3, 8), rng.text("!#*&%"), rng.alphanumeric(4, 8)),
        ),
        (
            _ASSIGNMENT_TEMPLATES,
            concat(initcap(rng.word()), rng.number(10, 9999), rng.text(("", "!"))),
        ),
        (token_templates, concat(rng.text(issuer_prefixes), rng.alphanumeric(20, 40))),
        (token_templates, concat(lit("AKIA"), upper(rng.alphanumeric(16, 16)))),
        (token_templates, concat_ws(".", *jwt_parts)),
        (
            _PRIVATE_KEY_TEMPLATES,
            concat(rng.text(_KEY_HEADERS), key_body, rng.base64(40, 64)),
        ),
        (
            _QUOTED_TEMPLATES,
            concat(rng.one_of(lit(""), rng.word()), punctuated, rng.base64(0, 5)),
        ),
        (
            _QUOTED_TEMPLATES,
            concat(rng.one_of(phrase, initcap(phrase)), rng.text(("", "", " 42!"))),
        ),
    ]


def _generate_hard_negatives(
    rng: _RandomColumnGenerator,
) -> list[tuple[Sequence[str], Column]]:
    word_a = rng.text(PLACEHOLDER_WORDS)
    word_b = rng.text(PLACEHOLDER_WORDS)
    references = (
        "${%s_%s}",
        "<%s-%s>",
        "{{%s.%s}}",
        "$%s_%s",
        "[%s%s]",
        "%s.%s()",
        "%s.%s",
    )
    uuid = concat_ws("-", *(rng.hexadecimal(size, size) for size in (8, 4, 4, 4, 12)))
    digits = translate(rng.hexadecimal(16, 24), "abcdef", "135790")
    placeholders = ("[%s]", "<%s key>", " + %s + ", "... %s ...", "paste %s key")
    masked_value = repeat(rng.text("x*0X."), rng.number(8, 36))
    return [
        (_ASSIGNMENT_TEMPLATES, rng.joined(("_", "-", ""), word_a, word_b)),
        (_ASSIGNMENT_TEMPLATES, upper(concat_ws("_", word_a, word_b))),
        (
            _ASSIGNMENT_TEMPLATES,
            printf(rng.text(references), rng.one_of(word_a, upper(word_a)), word_b),
        ),
        (
            _ASSIGNMENT_TEMPLATES,
            concat(rng.word(), rng.one_of(initcap(rng.word()), lit(""))),
        ),
        (
            _ASSIGNMENT_TEMPLATES,
            concat(rng.base64(6, 12, "[^a-z]"), rng.text(("", "."))),
        ),
        (
            _ASSIGNMENT_TEMPLATES + _BARE_TEMPLATES,
            concat(rng.text(("", "", "ghp_", "AKIA")), masked_value),
        ),
        (_IDENTIFIER_TEMPLATES + _BARE_TEMPLATES * 3, rng.hexadecimal(16, 64)),
        (_IDENTIFIER_TEMPLATES + _BARE_TEMPLATES * 3, uuid),
        (_IDENTIFIER_TEMPLATES + _BARE_TEMPLATES * 9, digits),
        (_IDENTIFIER_TEMPLATES + _BARE_TEMPLATES, rng.base64(24, 80)),
        (
            _BARE_TEMPLATES,
            rng.joined("-_/", word_a, rng.word(), word_b, rng.number(1, 2030)),
        ),
        (
            _QUOTED_TEMPLATES,
            concat_ws(" ", initcap(rng.base64(3, 7, "[^a-z]")), word_a, word_b),
        ),
        (_METADATA_TEMPLATES, rng.phrase()),
        (
            _PRIVATE_KEY_TEMPLATES + _QUOTED_TEMPLATES,
            printf(rng.text(placeholders), rng.one_of(word_a, upper(word_a))),
        ),
    ]
