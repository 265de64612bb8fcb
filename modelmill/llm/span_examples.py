"""Generate training data when no annotations exist by adding synthetic PII and hard negatives to corpus text."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from modelmill.llm.frames import let, null_to_empty
from modelmill.llm.span_model import MAX_ANNOTATED_TEXTS

# Each wildcard in a template is replaced by a random character from its alphabet. In addition, ! becomes a valid Luhn
# check digit and ? an invalid one.
WILDCARDS = {
    "#": "0123456789",
    "%": "23456789",
    "~": "abcdefghijklmnopqrstuvwxyz",
    "^": "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567",
    "&": "0123456789abcdef",
}

# Each entry is (kind, value templates, prefix templates). The kind is None for hard negatives.
# Alternatives are pipe-separated.
EXAMPLE_TEMPLATES = (
    (
        "email",
        "~~~~~.##@~~~~.example.com|~~~~ [at] ~~~~~ [dot] org|~~~.~~~~(at)~~~~~~.net",
        "|mail: |contact |write ",
    ),
    (
        "ip",
        "1##.%#.1##.#|2001:db8:&&&&::&&|2001:db8:&&&:&&&&:&&:&&&&:&&&&:&&&|fe80::&&&&:&&&",
        "|ip |host: ",
    ),
    (
        "card",
        "4##############!|52#############!|37############!",
        "|card |visa |1##.%#.#.1## |555-#### |12/2# ",
    ),
    (
        "card",
        "51## #### #### ###!|4###-####-####-###!|4###.####.####.###!|37## ###### ####!",
        "|card |visa ",
    ),
    (
        "phone",
        "+1 (%##) %##-####|(%##) %##-####|%##-%##-####|%##.%##.####|+1-%##-%##-####",
        "|call |tel. ",
    ),
    (
        "phone",
        "%##%######|%## %## ####|0%# #######|0% ## ## ## ##|0%## ### ####",
        "phone: |tel |mobile |fax ",
    ),
    ("national_id", "1##-%#-####|5##-%#-####", "|ssn |social security number "),
    ("national_id", "1##%#####|4## %# ####", "ssn: |tax id |passport "),
    (
        "iban",
        "DE89 3704 0044 0532 0130 00|GB82WEST12345698765432|FR14 2004 1010 0505 0001 3M02 606",
        "|to ",
    ),
    ("iban", "DE## #### #### #### #### ##|ES######################", "iban |account: "),
    (
        "secret",
        "AKIA^^^^^^^^^^^^^^^^|ghp_~^#~~^~#^~~^#~^~~#^~^~#~^~~^#~^~~^#~|sk_live_#~^~~#^~^~#~^~~^#~^~",
        "|key: ",
    ),
    (
        "secret",
        f"#{'&' * 17}|#{'&' * 39}|~^#~~^~#^~~^#~^~~#^~",
        'password=|token = "|api_key: |Bearer |secret="',
    ),
    (
        None,
        "20##-0%-1#|0%.0%.19##|0%/1#/20##|1#:%#:%#|0%:1#:0#|%.#|####|19##-20##|%# ### ###|0%-1#",
        "|on |total ",
    ),
    (
        None,
        "%##%######|%##-%##-####|1##-%#-####|4##############?|978-#-##-######-#",
        "order |invoice |isbn |part ",
    ),
    (
        None,
        "#########|##########|17###########|###############?|#### #### #### ###?|0% ## ## ## ##",
        "|no. ",
    ),
    (None, "%.#.%###.%##|1#.#.%####.#|9##.%#.#.7##", "|version |build "),
    (
        None,
        f"#{'&' * 39}|#{'&' * 17}|#&&&&&&&-&&&&-4&&&-a&&&-&&&&&&&&&&&&|~~~~~~-~~~~~-20##-~~~",
        "|commit |/",
    ),
    (
        None,
        "AB##^^^^########|PO## #### #### ####|&&:&&:&&:&&:&&:&#|~~~~~~_~~~~~~~~_v#",
        "|ref |serial ",
    ),
)
TRAILING_CONTEXTS = ' | |. |, |\n|" | 4##############?| %#.1##.#.%# '


def generate_synthetic_examples(
    documents: DataFrame,
    num_examples: int = MAX_ANNOTATED_TEXTS,
    text_column: str = "text",
) -> DataFrame:
    """Return about ``num_examples`` rows of ``text`` and ``spans``, each a short excerpt plus one synthetic value."""
    combinations = [
        (kind or "", template, prefix)
        for kind, templates, prefixes in EXAMPLE_TEMPLATES
        for template in templates.split("|")
        for prefix in prefixes.split("|")
    ]
    num_documents = max(documents.count(), 1)
    sampled_df = documents.select(null_to_empty(text_column).alias("text")).sample(
        min(num_examples / num_documents, 1.0), seed=0
    )
    phrase = F.regexp_extract("text", r"(?<!\pL)(?:\pL{1,20}+[,.]? ){3}", 0).alias(
        "phrase"
    )
    copy_index = F.explode(
        F.sequence(F.lit(1), F.lit(max(num_examples // num_documents, 1)))
    ).alias("copy")
    examples_df = sampled_df.select(phrase, F.xxhash64("text").alias("seed")).select(
        "*", copy_index
    )
    examples_df = examples_df.withColumn("seed", F.xxhash64("seed", "copy"))

    def choose(options: list[str], *salt: Column) -> Column:
        return F.get(
            F.split(F.lit("|".join(options)), r"\|"),
            F.pmod(F.hash("seed", *salt), F.lit(len(options))),
        )

    kinds, templates, prefixes = zip(*combinations)
    column_templates = {
        "lead": choose(prefixes),
        "value": choose(templates),
        "follower": choose(TRAILING_CONTEXTS.split("|"), F.lit(0)),
    }
    examples_df = examples_df.withColumns(
        {
            "kind": choose(kinds),
            **{
                name: _fill_template(template, name)
                for name, template in column_templates.items()
            },
        }
    )
    start = F.length("phrase") + F.length("lead")
    span = F.struct(
        "kind", start.alias("start"), (start + F.length("value")).alias("end")
    )
    return examples_df.select(
        F.concat("phrase", "lead", "value", "follower").alias("text"),
        F.filter(F.array(span), lambda annotation: annotation.kind != "").alias(
            "spans"
        ),
    )


def _fill_template(template: Column, salt: str) -> Column:
    alphabets = F.create_map(
        *(F.lit(text) for pair in WILDCARDS.items() for text in pair)
    )

    def replace_wildcard(char, index):
        alphabet = F.try_element_at(alphabets, char)
        alphabet_position = (
            F.pmod(F.hash("seed", F.lit(salt), index), F.length(alphabet)) + 1
        )
        return F.coalesce(F.substr(alphabet, alphabet_position, F.lit(1)), char)

    def fill_check_digit(value):
        digits = F.split(F.reverse(F.regexp_replace(value, "[^0-9]", "")), "")
        weighted_digits = F.transform(
            digits, lambda digit, index: (F.ascii(digit) - 48) * (2 - index % 2)
        )
        checksum = F.aggregate(
            weighted_digits, F.lit(0), lambda acc, x: acc + x + (x > 9).cast("int")
        )
        valid_digit, invalid_digit = (
            F.pmod(offset - checksum, F.lit(10)).cast("string") for offset in (0, 1)
        )
        return F.replace(
            F.replace(value, F.lit("!"), valid_digit), F.lit("?"), invalid_digit
        )

    return let(
        F.array_join(F.transform(F.split(template, ""), replace_wildcard), ""),
        fill_check_digit,
    )
