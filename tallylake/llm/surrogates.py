"""Pseudonymize personal data with keyed surrogates of the same type, using only DataFrame operations.

Mentions are normalized to entities, so "+1 (202) 555-0100" and "202-555-0100" are the same phone
number. Each entity gets a surrogate derived from a keyed hash, retrying if it collides with a real
entity or another surrogate. The surrogate is then formatted to match each original mention.
"""

import hashlib
import re
import string
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallylake.llm import entities, people
from tallylake.operators.joins import join_skewed
from tallylake.session import materialize

_ENTITY_KEY = ["kind", "value"]
_ALPHANUMERIC = r"[\p{L}\p{N}]"
_NON_ALPHANUMERIC = r"[^\p{L}\p{N}]"

# After this many collisions, the format is considered exhausted and each retry appends one more digit.
_FORMAT_PRESERVING_ATTEMPTS = 12

# Non-identifying parts of a mention, such as a country code or top-level domain, are preserved.
_PUBLIC_PREFIX_PATTERNS = {
    "phone": r"^\+(?:\d{1,3}(?=[ .(-])|\d)|^0",
    "secret": "^(?:AKIA|ghp_|sk-|sk_live_|xoxb-)",
}
_PUBLIC_SUFFIX_PATTERNS = {"email": r"\.\p{L}+$"}

_VOWELS = "aeiouyаеиоуыэюяαεηιουωάέήίόύώ"


def replace_personal_data(docs: DataFrame, key: str) -> DataFrame:
    """Replace PII in `text` with surrogates and add `n_replaced`, the number of mentions replaced.

    Detects email and IP addresses, phone, card, bank account and national ID numbers, passwords and
    other secrets, and person names (see `people`). Once a document names a person, standalone parts of
    that name are replaced throughout it. Titles, initials and particles such as "van" are preserved.

    The entity-to-surrogate mapping is one-to-one across the corpus. No surrogate matches a real entity
    in the corpus, except for known given names, which are permuted within their gender and script.
    Check digits stay valid. Surrogates cannot be reversed without `key`. Null and empty texts are
    unchanged, and texts may be of any length. Rows with null or duplicate IDs are processed
    independently, other columns pass through, and empty input produces empty output.
    """

    def text_matches(regex: str) -> Column:
        return F.coalesce(F.col("text").rlike(regex), F.lit(False))

    def materialize_with_row_id(df: DataFrame) -> DataFrame:
        return materialize(
            df.select("row", F.monotonically_increasing_id().alias("number"))
        )

    # Only materialize and shuffle documents that may contain PII.
    row = F.struct(*docs).alias("row")
    may_contain_pii = text_matches(
        f"{entities.WORD_START}(?:{entities.IDENTIFIER_PATTERN}|{people.PERSON_PATTERN})"
    )
    pii_docs = materialize_with_row_id(docs.filter(may_contain_pii).select(row))
    learned_names = materialize(people.learn_given_names(pii_docs.select("row.text")))
    if learned_names.isEmpty():
        pii_docs = pii_docs.withColumn("learned", F.array().cast("array<string>"))
    else:
        pii_docs = materialize_with_row_id(
            pii_docs.select("row").union(
                docs.filter(
                    text_matches(people.PERSON_CANDIDATE_PATTERN) & ~may_contain_pii
                ).select(row)
            )
        )
        pii_docs = people.with_learned_names(
            pii_docs, "number", F.col("row.text"), learned_names
        )
        may_contain_pii = (
            text_matches(people.PERSON_CANDIDATE_PATTERN) | may_contain_pii
        )
    identifier_pattern = F.lit(
        f"{entities.WORD_START}(?:{entities.IDENTIFIER_PATTERN})"
    )
    pattern = F.concat_ws(
        "|",
        identifier_pattern,
        people.build_name_pattern(F.col("row.text"), F.col("learned")),
    )
    pii_docs = materialize(
        pii_docs.withColumn("pattern", pattern)
        .select(
            "row",
            "number",
            F.regexp_extract_all("row.text", "pattern", 0).alias("mentions"),
            F.split("row.text", F.col("pattern")).alias("between"),
        )
        .withColumn("row", F.col("row").withField("text", F.lit("")))
    )
    mentions = pii_docs.select(
        "number", F.posexplode("mentions").alias("at", "mention")
    )
    mentions = materialize(_with_entity_columns(mentions, learned_names))
    surrogates = assign_surrogates(
        mentions.select(*_ENTITY_KEY, "gender").distinct(), key
    )
    formatted_mentions = join_skewed(mentions, surrogates, _ENTITY_KEY).select(
        "number", F.struct("at", _format_surrogate()).alias("piece")
    )
    replacements_by_doc = formatted_mentions.groupBy("number").agg(
        F.array_sort(F.collect_list("piece")).alias("pieces")
    )
    replacements = F.coalesce("pieces.written", F.array())
    text = F.array_join(
        F.zip_with("between", replacements, lambda a, b: F.concat_ws("", a, b)), ""
    )
    rewritten_docs = pii_docs.join(replacements_by_doc, "number", "left").select(
        F.col("row").withField("text", text).alias("row"),
        F.size("mentions").alias("n_replaced"),
    )
    unchanged_docs = docs.filter(~may_contain_pii).select(
        F.struct(*docs).alias("row"), F.lit(0).alias("n_replaced")
    )
    output_columns = [
        F.col("row")[name].alias(name)
        for name in docs.columns
        if name.lower() != "n_replaced"
    ]
    return unchanged_docs.unionByName(rewritten_docs).select(
        *output_columns, "n_replaced"
    )


def assign_surrogates(entities_df: DataFrame, key: str) -> DataFrame:
    """Assign a `surrogate` to each distinct `kind` and `value`. On a collision, the smallest value keeps it."""
    secret = hashlib.sha256(key.encode()).hexdigest()
    entities_df = materialize(
        entities_df
        if "gender" in entities_df.columns
        else entities_df.withColumn("gender", F.lit(None).cast("string"))
    )
    is_given_name = F.col("kind") == "given_name"
    assigned_dfs = [
        entities_df.filter(is_given_name).select(
            *_ENTITY_KEY,
            _build_given_name_map(secret)[F.col("value")].alias("surrogate"),
        )
    ]
    reserved_dfs = [entities_df.select("kind", F.col("value").alias("surrogate"))]
    pending = entities_df.filter(~is_given_name)
    attempt = 0
    while not pending.isEmpty():
        seed = F.sha2(
            F.concat_ws(":", F.lit(secret), F.lit(attempt), *_ENTITY_KEY), 256
        )
        candidates = pending.withColumns(
            {"seed": seed, "letters": _surrogate_alphabet()}
        )
        candidates = candidates.select(
            *_ENTITY_KEY, _generate_candidate(attempt).alias("surrogate")
        )
        candidates = candidates.filter(
            (F.col("kind") != "learned_name")
            | ~F.col("surrogate").isin(people.KNOWN_GIVEN_NAMES)
        )
        accepted = candidates.groupBy("kind", "surrogate").agg(
            F.min("value").alias("value")
        )
        accepted = materialize(
            accepted.join(
                reduce(DataFrame.union, reserved_dfs),
                ["kind", "surrogate"],
                "left_anti",
            )
        )
        assigned_dfs.append(accepted)
        reserved_dfs.append(accepted.select("kind", "surrogate"))
        pending = materialize(pending.join(accepted, _ENTITY_KEY, "left_anti"))
        attempt = attempt + 1
    return reduce(DataFrame.unionByName, assigned_dfs)


def _case_when(cases: list[tuple[Column, Column]], otherwise: Column) -> Column:
    return reduce(
        lambda acc, case: acc.when(*case), cases[1:], F.when(*cases[0])
    ).otherwise(otherwise)


def _with_entity_columns(mentions: DataFrame, learned_names: DataFrame) -> DataFrame:
    """Add `kind`, `gender`, the `private` part, its prefix `before` and suffix `after`, and the canonical `value`."""
    mention = F.col("mention")
    kind = F.col("kind")
    private = F.col("private")
    kind_cases = [
        (mention.rlike(f"^(?:{pattern})$"), F.lit(name))
        for name, pattern in entities.PATTERNS.items()
    ]
    kind_cases.append(
        (F.initcap(mention).isin(people.KNOWN_GIVEN_NAMES), F.lit("given_name"))
    )
    kind_cases.append((F.col("name").isNotNull(), F.lit("learned_name")))
    kind_cases.append((mention.rlike(f"^{people.NAME_WORD}$"), F.lit("surname")))

    def extract_affix(patterns: dict[str, str]) -> Column:
        cases = [
            (kind == name, F.regexp_extract(mention, pattern, 0))
            for name, pattern in patterns.items()
        ]
        return _case_when(cases, F.lit(""))

    private_length = F.length(mention) - F.length("before") - F.length("after")
    value = _case_when(
        [
            (kind.isin("given_name", "learned_name"), F.initcap(private)),
            (kind.isin("ipv4", "secret"), private),
            (
                kind.isin("email", "ipv6", "surname"),
                F.lower(F.concat(private, "after")),
            ),
        ],
        F.regexp_replace(private, _NON_ALPHANUMERIC, ""),
    )
    return (
        mentions.join(learned_names, F.initcap(mention) == F.col("name"), "left")
        .withColumn("kind", _case_when(kind_cases, F.lit("secret")))
        .withColumns(
            {
                "before": extract_affix(_PUBLIC_PREFIX_PATTERNS),
                "after": extract_affix(_PUBLIC_SUFFIX_PATTERNS),
            }
        )
        .withColumn(
            "private", F.substring(mention, F.length("before") + 1, private_length)
        )
        .withColumn("value", value)
    )


def _build_given_name_map(secret: str) -> Column:
    """Build a map column from each given name to the next one in a keyed cyclic permutation of its list."""
    pairs = []
    for names in entities.GIVEN_NAMES.values():
        cycle = sorted(
            names, key=lambda name: hashlib.sha256(f"{secret}:{name}".encode()).digest()
        )
        pairs.extend(zip(cycle, [*cycle[1:], cycle[0]]))
    return F.map_from_arrays(*(F.lit(list(items)) for items in zip(*pairs)))


def _seeded_random_int(position: Column, size: Column | int) -> Column:
    return F.pmod(F.xxhash64("seed", position), F.lit(size)).cast("int")


def _random_char(alphabet: Column | str, position: Column) -> Column:
    return F.substring(
        F.lit(alphabet), _seeded_random_int(position, F.length(F.lit(alphabet))) + 1, 1
    )


def _split_chars(text: Column) -> Column:
    return F.regexp_extract_all(text, F.lit("(?s)."), 0)


def _randomize_chars(text: Column, letters: Column | None = None) -> Column:
    """Randomize digits and letters, preserving case. Letters come from `letters` or form same-script syllables."""

    def replace_char(char: Column, position: Column) -> Column:
        script_cases = [
            (
                char.rlike(script),
                F.when(position % 2 == 0, consonants).otherwise(vowels),
            )
            for script, (consonants, vowels) in entities.ALPHABETS.items()
        ]
        alphabet = _case_when(
            [(char.rlike(r"\p{N}"), F.lit(string.digits)), *script_cases], char
        )
        if letters is not None:
            alphabet = F.when(char.rlike(r"\p{L}"), letters).otherwise(alphabet)
        replacement = _random_char(alphabet, position)
        return F.when(char != F.lower(char), F.upper(replacement)).otherwise(
            replacement
        )

    return F.array_join(F.transform(_split_chars(text), replace_char), "")


def _luhn_sum(digits: Column) -> Column:
    def luhn_term(digit: Column, position: Column) -> Column:
        weighted = digit.try_cast("int") * (position % 2 + 1)
        return weighted % 10 + (weighted >= 10).cast("int")

    return (
        F.aggregate(
            F.transform(F.reverse(_split_chars(digits)), luhn_term),
            F.lit(0),
            lambda acc, x: acc + x,
        )
        % 10
    )


def _generate_iban(value: Column) -> Column:
    """Generate an IBAN with the same country and format, and valid mod-97 check digits."""

    def update_mod97(acc: Column, char: Column) -> Column:
        number = F.conv(char, 36, 10).cast("int")
        return (acc * F.when(number > 9, 100).otherwise(10) + number) % 97

    country = F.substring(value, 1, 2)
    account = _randomize_chars(F.substr(value, F.lit(5)), F.lit(string.ascii_lowercase))
    remainder = F.aggregate(
        _split_chars(F.concat(account, country, F.lit("00"))), F.lit(0), update_mod97
    )
    return F.concat(country, F.format_string("%02d", 98 - remainder), account)


def _generate_name(num_syllables: int) -> Column:
    """Generate a name from first syllables and an ending of known names matching `gender` and the script of `value`."""

    def build_syllable_pools(script: str, genders: tuple[str, ...]) -> Column:
        names = " ".join(
            name.lower()
            for gender in genders
            for name in entities.GIVEN_NAMES[script, gender]
        )
        prefixes = sorted(set(re.findall(rf"\b[^ {_VOWELS}]+[{_VOWELS}]", names)))
        suffixes = sorted(
            set(re.findall(rf"[^ ь{_VOWELS}][{_VOWELS}]+[^ {_VOWELS}]*\b", names))
        )
        return F.array(
            *(
                F.split(F.lit(" ".join(syllables)), " ")
                for syllables in (prefixes, suffixes)
            )
        )

    def sample_name(pools: Column) -> Column:
        pool_sequence = [pools[0]] * num_syllables + [pools[1]]
        return F.initcap(
            F.concat(
                *[
                    pool[_seeded_random_int(F.lit(i), F.size(pool))]
                    for i, pool in enumerate(pool_sequence)
                ]
            )
        )

    all_genders = ("female", "male")
    scripts = dict.fromkeys(script for script, _ in entities.GIVEN_NAMES)
    pools_by_script = {
        s: _case_when(
            [
                (F.col("gender") == g, build_syllable_pools(s, (g,)))
                for g in all_genders
            ],
            build_syllable_pools(s, all_genders),
        )
        for s in scripts
    }
    pools = _case_when(
        [
            (F.col("value").rlike(rf"\p{{Is{s}}}"), pool)
            for s, pool in pools_by_script.items()
        ],
        pools_by_script["latin"],
    )
    return F.transform(F.array(pools), sample_name)[0]


def _surrogate_alphabet() -> Column:
    """Return the alphabet for `value`. Using a separate column avoids rescanning a long secret for every letter."""
    return F.when(
        F.col("value").rlike("^[0-9a-fA-F:]+$"), entities.HEX_DIGITS[10:]
    ).otherwise(string.ascii_lowercase)


def _generate_candidate(attempt: int) -> Column:
    """Generate a candidate surrogate in the canonical form of `value`, using the `seed` and `letters` columns."""
    kind, value = F.col("kind"), F.col("value")

    def randomize_stem(suffix_pattern: str, extra_chars: int = 0) -> Column:
        stem = F.regexp_replace(value, suffix_pattern, "")
        stem = F.concat(stem, F.repeat(F.substring(value, 1, 1), extra_chars))
        return F.concat(
            _randomize_chars(stem), F.regexp_extract(value, suffix_pattern, 0)
        )

    # Card numbers keep their first digit, which identifies the network, and pass the Luhn check if the original did.
    card_body = F.concat(
        F.substring(value, 1, 1),
        _randomize_chars(F.substring(value, 2, F.length(value) - 2)),
    )
    check_digit = F.pmod(
        _luhn_sum(value) - _luhn_sum(F.concat(card_body, F.lit("0"))), F.lit(10)
    )
    octets = [
        _seeded_random_int(F.lit(i), size) + 1
        for i, size in enumerate((223, 254, 254, 254))
    ]
    candidate = _case_when(
        [
            (
                kind == "surname",
                randomize_stem(entities.GENDERED_SUFFIX, extra_chars=attempt // 2),
            ),
            (kind == "learned_name", _generate_name(2 + attempt // 2)),
            (kind == "iban", _generate_iban(value)),
            (kind == "email", randomize_stem(_PUBLIC_SUFFIX_PATTERNS["email"])),
            (kind == "card", F.concat(card_body, check_digit)),
            (kind == "ipv4", F.concat_ws(".", *octets)),
        ],
        _randomize_chars(value, F.col("letters")),
    )
    return F.concat(
        candidate,
        *(
            _random_char(string.digits, F.lit(-1 - i))
            for i in range(attempt - _FORMAT_PRESERVING_ATTEMPTS + 1)
        ),
    )


def _format_surrogate() -> Column:
    """Format the surrogate with the original mention's separators, case and public prefix and suffix."""
    kind = F.col("kind")
    private = F.col("private")
    surrogate = F.col("surrogate")
    surrogate_chars = F.regexp_replace(surrogate, _NON_ALPHANUMERIC, "")

    def count_alphanumeric(text: Column) -> Column:
        return F.length(F.regexp_replace(text, _NON_ALPHANUMERIC, ""))

    def substitute_char(char: Column, position: Column) -> Column:
        replacement = F.substring(
            surrogate_chars,
            count_alphanumeric(F.substring(template, 1, position + 1)),
            1,
        )
        return _case_when(
            [
                (~char.rlike(_ALPHANUMERIC), char),
                (char != F.lower(char), F.upper(replacement)),
            ],
            replacement,
        )

    template = F.concat(private, "after")
    extra_chars = F.substring(
        surrogate_chars, count_alphanumeric(template) + 1, F.length(surrogate_chars)
    )
    formatted = F.concat(
        F.array_join(F.transform(_split_chars(template), substitute_char), ""),
        extra_chars,
    )
    case_matched = F.when(private == F.upper(private), F.upper(surrogate)).otherwise(
        surrogate
    )
    cases = [
        (kind.isin("given_name", "learned_name"), case_matched),
        (kind.isin("ipv4", "secret"), surrogate),
    ]
    return F.concat("before", _case_when(cases, formatted)).alias("written")
