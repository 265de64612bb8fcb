"""Proposes spans that may be personal data, and describes each by its format and context. Built-in functions only.

All patterns run in linear time and constant stack: repeats are possessive or bounded, and a match starts only where a
run of its first characters does.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from modelmill.llm.frames import let

KINDS = ("email", "ip", "card", "phone", "national_id", "iban", "secret")

_CONTEXT_CHARS = 32
_OCTET = r"0*(25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"

# Words before a span that hint at what it is, in English, German, French and Spanish.
CONTEXT_KEYWORDS = {
    "mail": "mail contact write reach kontakt courriel correo",
    "network": "ip host server client address login adresse",
    "payment": "card visa mastercard amex credit iban account karte konto carte compte tarjeta cuenta",
    "phone": "phone tel call mobile cell fax whatsapp handy téléphone móvil",
    "identity": "ssn social tax passport",
    "commerce": "order invoice isbn serial ref sku part tracking total price",
    "software": "version build release commit checksum section",
}


def _extract_digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _passes_luhn(value: Column) -> Column:
    def check(digits):
        weighted = F.transform(
            F.split(F.reverse(digits), ""),
            lambda digit, place: F.when(
                place % 2 == 1, F.translate(digit, "123456789", "246813579")
            ).otherwise(digit),
        )
        total = F.aggregate(
            weighted, F.lit(0), lambda so_far, digit: so_far + F.ascii(digit) - ord("0")
        )
        return F.length(digits).between(12, 19) & (total % 10 == 0)

    return let(_extract_digits(value), check)


def _passes_mod_97(value: Column) -> Column:
    def step(remainder, symbol):
        code = F.ascii(symbol)
        return (
            F.when(code < 65, remainder * 10 + code - 48).otherwise(
                remainder * 100 + code - 55
            )
            % 97
        )

    rotated = F.regexp_replace(F.replace(value, F.lit(" ")), "^(.{4})(.*)", "$2$1")
    remainder = F.aggregate(F.split(rotated, ""), F.lit(0), step)
    return value.rlike(r"^[A-Z]{2}[0-9]{2}[A-Z0-9 ]{11,40}\z") & (remainder == 1)


def _is_valid_ipv4(value: Column) -> Column:
    return value.rlike(rf"^({_OCTET}\.){{3}}{_OCTET}\z")


@dataclass(frozen=True)
class CandidateGenerator:
    """Proposes the leftmost non-overlapping matches of ``pattern``, in texts where the cheaper ``needs`` is found.

    A match for which ``proves`` holds is certain, and is kept whatever a model thinks of it.
    """

    kind: str
    pattern: str
    needs: str = "[0-9]"
    proves: Callable[[Column], Column] | None = None


CANDIDATE_GENERATORS = (
    CandidateGenerator(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        needs="@",
        proves=lambda value: F.lit(True),
    ),
    CandidateGenerator(
        "ip", r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++", proves=_is_valid_ipv4
    ),
    CandidateGenerator("card", r"[0-9](?:[ -]?[0-9])++", proves=_passes_luhn),
    CandidateGenerator(
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        proves=lambda value: F.length(_extract_digits(value)).between(9, 15),
    ),
    CandidateGenerator(
        "email",
        r"(?i)(?<![\w.+-])[\w.+-]++ ?[\[(]at[\])] ?[\w-]++(?:(?: ?[\[(]dot[\])] ?|\.)[\w-]++)++",
        needs=r"[\[(][aA][tT][\])]",
    ),
    CandidateGenerator(
        "ip", r"(?<![\w:])[0-9A-Fa-f]{1,4}+(?::[0-9A-Fa-f]{0,4}+){2,7}(?![\w:])"
    ),
    CandidateGenerator(
        "card",
        r"(?<![\w.])(?:\d{13,19}+|\d{4}(?:[ .-]\d{4}){3}|\d{4}[ .-]\d{6}[ .-]\d{5})(?!\w)",
    ),
    CandidateGenerator(
        "phone",
        r"(?<![\w+])(?:\+?1[ .-]?)?(?:\([0-9]{3}\) ?|[0-9]{3}[ .-]?)[0-9]{3}[ .-]?[0-9]{4}(?!\w)",
    ),
    CandidateGenerator(
        "phone", r"(?<![\w.+-])0[0-9]{1,4}+(?:[ ./-][0-9]{2,8}+){1,4}(?!\w)"
    ),
    CandidateGenerator(
        "national_id", r"(?<![\w-])[0-9]{3}[ -]?[0-9]{2}[ -]?[0-9]{4}(?![\w-])"
    ),
    CandidateGenerator(
        "iban",
        r"(?<!\w)[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?(?!\w)",
    ),
    CandidateGenerator(
        "secret",
        r"(?<![\w-])(?=[A-Za-z_-]*+[0-9]|A[KS]IA)[\w-]{16,}+",
        needs="[0-9]|A[KS]IA",
    ),
)


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Each element of an array combined with all before it, in a logarithmic number of passes."""

    def scan(whole):
        passes = F.sequence(F.lit(0), F.floor(F.log2(F.size(whole) + 1)).cast("int"))
        strides = F.transform(passes, lambda power: F.pow(2, power).cast("int"))
        return F.aggregate(strides, whole, widen)

    def widen(so_far, stride):
        return F.transform(
            so_far,
            lambda own, i: F.coalesce(combine(F.get(so_far, i - stride), own), own),
        )

    return let(values, scan)


def find_candidate_spans(text: Column) -> Column:
    """An array of all proposals, which may overlap if their generators differ.

    Each has its ``kind``, ``generator``, ``start``, ``end``, ``value``, the text ``before`` and ``after``, and whether
    it is ``certain``. Positions count code points from 0, and the end is exclusive.
    """
    found = []
    for needs in dict.fromkeys(generator.needs for generator in CANDIDATE_GENERATORS):
        sharing = [
            _proposals(text, number)
            for number, generator in enumerate(CANDIDATE_GENERATORS)
            if generator.needs == needs
        ]
        found.append(F.when(text.rlike(needs), F.concat(*sharing)).otherwise(F.array()))
    return F.concat(*found)


def _proposals(text: Column, number: int) -> Column:
    """The matches and the gaps between them alternate, so their running lengths are the positions."""
    generator = CANDIDATE_GENERATORS[number]

    def located(values, gaps):
        def span(end, index):
            return F.struct(
                F.lit(KINDS.index(generator.kind)).alias("kind"),
                F.lit(number).alias("generator"),
                (end - F.length(values[index])).alias("start"),
                end.alias("end"),
                (
                    generator.proves(values[index])
                    if generator.proves
                    else F.lit(False)
                ).alias("certain"),
                values[index].alias("value"),
                F.right(gaps[index], F.lit(_CONTEXT_CHARS)).alias("before"),
                F.left(gaps[index + 1], F.lit(_CONTEXT_CHARS)).alias("after"),
            )

        lengths = F.transform(
            values, lambda value, index: F.length(gaps[index]) + F.length(value)
        )
        return F.transform(
            prefix_scan(lengths, lambda earlier, own: earlier + own), span
        )

    def with_gaps(values):
        return let(
            F.when(F.size(values) > 0, F.split(text, generator.pattern)),
            lambda gaps: located(values, gaps),
        )

    return let(F.regexp_extract_all(text, F.lit(generator.pattern), 0), with_gaps)


def features(candidate: Column) -> Column:
    """An array of small whole numbers that describe a proposal."""
    value = candidate["value"]
    before = F.lower(candidate["before"])
    after = F.lower(candidate["after"])

    def count(symbols):
        return F.least(F.regexp_count(value, F.lit(symbols)), F.lit(48))

    of_format = [
        *(
            count(symbols)
            for symbols in (".", "[0-9]", "[a-z]", "[A-Z]", " ", r"\.", "-", ":")
        ),
        _passes_luhn(value),
        _passes_mod_97(value),
        _is_valid_ipv4(value),
        value.rlike(r"^[+(]"),
        value.rlike(r"^(4|5[1-5]|2[2-7]|3[47]|6)"),
        value.rlike(r"^(A[KS]IA|gh[pousr]_|sk[_-]|xox[abp]-|AIza)"),
        value.rlike(
            r"^[0-9]{1,2}[./-][0-9]{1,2}[./-](19|20)[0-9]{2}|^(19|20)[0-9]{2}-[01][0-9]-"
        ),
        value.contains("::"),
    ]
    of_context = [
        *(
            before.rlike(rf"(?<!\pL)({words.replace(' ', '|')})(?!\pL)")
            for words in CONTEXT_KEYWORDS.values()
        ),
        before.rlike(
            r"""(password|passwd|pwd|token|secret|key|bearer)["']?\s*[:= ]\s*["']?\z"""
        ),
        before.rlike(r"[0-9][ .-]?\z") | after.rlike(r"^[ .-]?[0-9]"),
        before.rlike(r"[\pL/_]\z") | after.rlike(r"^[\pL/_]"),
    ]
    origin = [
        candidate["generator"] == number for number in range(len(CANDIDATE_GENERATORS))
    ]
    return F.array(
        *(feature.cast("int") for feature in (*origin, *of_format, *of_context))
    )
