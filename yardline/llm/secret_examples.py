"""Invented labelled findings that a scanner for secrets has to tell apart.

Secrets and look-alikes come in the same alphabets and lengths: keys and passwords against
commit hashes, checksums, identifiers, placeholders, paths and code. What differs is how a
value is built and what stands before it. None of the values is real.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

WORDS = ("garden", "river", "summer", "window", "market", "silver", "coffee", "monkey", "dragon", "winter", "orange", "bridge")
CREDENTIALS = ("token", "api_key", "password", "secret", "client_secret", "access_key", "auth", "db_password", "passwd")
ASSIGNING = (' = "', ": ", "=", " = ", '": "', " = '")
HASH_PLACES = ("commit ", "in commit ", "sha256 ", "sha256: ", "md5 = ", "checksum: ", "digest=", "git checkout ", "revision ",
               "fixed by ", "merge ", "the hash ")
ID_PLACES = ("uuid: ", "id=", "request ", "session id ", "order ", "device ", "for user ", "see ")
PLACEHOLDERS = ("your-token-here", "<password>", "example-key", "${SECRET_TOKEN}", "YOUR_API_KEY", "placeholder", "config.get",
                "xxxxxxxxxxxxxxxx", "********", "none", "os.environ", "get_password()", "required", "the-secret-name", "<key>",
                "<your-api-key", "user.password", "request.headers.token", "settings.API_KEY", "{{ token }}", "read_secret(path)")
PATHS = ("src/main/config/token/file", "docs/images/default-user-image", "/etc/ssl/private/server-key", "getUserNameFromConfig",
         "DEFAULT_CONNECTION_TIMEOUT", "some-very-long-file-name", "test_user_can_reset_password")


def labelled_examples(spark: SparkSession, rows: int = 6_000, seed: int = 1) -> DataFrame:
    """``rows`` made-up findings: found, before (the text ahead of it) and label, 1 for secrets."""
    def draw(salt: int) -> Column:
        return F.xxhash64("id", F.lit(seed), F.lit(salt))

    def one_of(choices: tuple[str, ...], salt: int) -> Column:
        return F.element_at(F.array(*[F.lit(c) for c in choices]), (F.pmod(draw(salt), F.lit(len(choices))) + 1).cast("int"))

    digits = F.sha2(draw(1).cast("string"), 256)
    mixed = F.regexp_replace(F.base64(F.unhex(digits)), "[+/=]", "")
    assigned = F.concat(one_of(CREDENTIALS, 2), one_of(ASSIGNING, 3))
    uuid = F.regexp_replace(digits, "^(.{8})(.{4})(.{4})(.{4})(.{12}).*$", "$1-$2-$3-$4-$5")
    number = F.pmod(draw(4), F.lit(9000)).cast("string")
    word, long = one_of(WORDS, 5), (F.pmod(draw(6), F.lit(24)) + 16).cast("int")
    length = F.element_at(F.array(F.lit(32), F.lit(40), F.lit(64)), (F.pmod(draw(7), F.lit(3)) + 1).cast("int"))
    hashed = F.substring(digits, F.lit(1), length)
    kinds = [
        (1, assigned, F.substring(mixed, F.lit(1), long)),
        (1, assigned, hashed),
        (1, assigned, F.concat(word, number)),
        (1, assigned, F.concat(F.initcap(word), one_of(("!", "#", "@", "_", "?"), 8), number)),
        (1, F.lit("Authorization: Bearer "), F.substring(mixed, F.lit(1), long)),
        (0, one_of(HASH_PLACES, 9), hashed),
        (0, one_of(ID_PLACES, 10), uuid),
        (0, assigned, F.concat(one_of(PLACEHOLDERS, 11), one_of(("", "", "1", "2", "42", "(name"), 13))),
        (0, F.concat(word, F.lit(" ")), one_of(PATHS, 12)),
        (0, F.concat(word, F.lit(" ")), F.substring(mixed, F.lit(1), long)),
    ]
    made = F.array(*[F.struct(found.alias("found"), before.alias("before"), F.lit(float(label)).alias("label"))
                     for label, before, found in kinds])
    return spark.range(rows).select(F.element_at(made, (F.col("id") % len(kinds) + 1).cast("int")).alias("e")).select("e.*")
