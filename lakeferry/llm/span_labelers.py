"""PII definitions: the regexes that find candidate spans and the labelers that vote on them.

Patterns use possessive quantifiers and match only from the start of a character run. They find the
same matches as the naive patterns, but in linear time and without deep recursion on very long runs.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from lakeferry.llm.expressions import bind, total
from lakeferry.llm.label_model import vote
from lakeferry.llm.text_statistics import STOP_WORDS

# Common English, German, French and Spanish given names and surnames.
_GIVEN_NAMES = """
    alice ana andreas anna anne antonio barbara bob camille carlos carmen charles claire daniel
    david elena elizabeth emily emma francisco hans isabel isabelle jacques james jane javier jean
    jennifer jessica john jose josé joseph juan julia karen klaus laura linda louis lucia lukas
    manuel maria marie mark mary michael michel miguel monika nathalie nicolas olivia patricia paul
    peter petra philippe pierre richard robert sabine sarah sophie stefan susan thomas ursula
    william wolfgang
""".split()
_SURNAMES = """
    anderson becker bernard brown clark davis doe dubois dupont durand fernandez fischer garcia
    garcía gomez gonzalez harris hernandez hoffmann jackson johnson jones laurent lee leroy lopez
    martin martinez meyer miller moore moreau müller perez petit rodriguez sanchez schmidt
    schneider schulz smith taylor thompson wagner walker weber white williams wilson
""".split()
# Trailing words that mark a capitalised phrase as a non-person entity, such as a company or place.
_NON_PERSON_WORDS = """
    agency airport avenue bank church city college commons company corporation county foundation
    group hotel inc institute kingdom licence license ltd park reserved river road school software
    states street university
""".split()
_STREET_TYPES = (
    "ave avenue blvd boulevard court drive lane place rd road square street way".split()
)
_TOP_LEVEL_DOMAINS = (
    "at au ca ch co com de edu es eu fr gov info io it mx net nl org uk us".split()
)

# Context words that typically precede a technical identifier.
_TECHNICAL_CUES = (
    "build checksum commit digest hash invoice isbn md5 order release serial sha sha1 sha256 sku "
    "tracking uuid version"
).split()

LABELERS = ("format", "filler", "known_start", "known_end", "cue", "technical_cue")
SHAPE_FEATURES = ("assigned", "opens_sentence", "long")
CONTEXT_CHARS = 40


@dataclass(frozen=True)
class PiiKind:
    """Detection rules for one kind of PII.

    ``pattern`` matches candidates, and ``sign`` names the prefilter a text must pass to have any.
    ``is_valid`` validates a candidate's format and is the only criterion for a ``certain`` kind.
    The gazetteers give the prefix pattern (``starts``) and last words (``ends``) of true matches.
    ``cues`` are context words that typically precede a true match.
    """

    name: str
    pattern: str
    sign: str | None = "digit"
    is_valid: Callable[[Column], Column] | None = None
    certain: bool = False
    starts: str | None = None
    false_starts: str | None = None
    ends: Sequence[str] = ()
    false_ends: Sequence[str] = ()
    cues: Sequence[str] = ()

    def votes(self, value: Column, left_context: Column) -> Column:
        """Return the votes on a candidate, given its left context, in `LABELERS` order."""
        valid = self.is_valid(value) if self.is_valid else F.lit(None).cast("boolean")
        last_word = F.lower(F.substring_index(F.translate(value, ".", " "), " ", -1))
        return F.array(
            bind(valid, lambda is_valid: vote(yes=is_valid, no=~is_valid)),
            vote(no=value.rlike(r"^(\S++) \1\z|(\w)\2{7}")),
            vote(
                yes=_starts_with_pattern(value, self.starts),
                no=_starts_with_pattern(value, self.false_starts),
            ),
            vote(yes=last_word.isin(*self.ends), no=last_word.isin(*self.false_ends)),
            vote(yes=_has_preceding_cue(left_context, self.cues)),
            vote(no=_has_preceding_cue(left_context, _TECHNICAL_CUES)),
        )


def shape_features(value: Column, left_context: Column) -> Column:
    """Return 0/1 flags for `SHAPE_FEATURES`, the candidate features that no labeler votes on."""
    flags = (
        left_context.rlike(r"""[:=] ?["']?\z"""),
        left_context.rlike(r"(?:^|\n|[.!?] )\z"),
        F.length(value) > 24,
    )
    return F.array(*(flag.cast("int") for flag in flags))


def build_prefilters(text: Column) -> dict[str, Column]:
    """Build cheap predicates that let most texts skip most of the PII regexes."""
    return {"digit": text.rlike("[0-9]"), "at_sign": text.contains("@")}


def _any_word_pattern(words: Sequence[str]) -> str:
    return f"(?iu:{'|'.join(words)})(?!\\p{{L}})"


def _starts_with_pattern(value: Column, pattern: str | None) -> Column | bool:
    return value.rlike(f"^(?:{pattern})") if pattern else False


def _has_preceding_cue(left_context: Column, cues: Sequence[str]) -> Column | bool:
    """Check for a cue before the candidate in the same sentence, with at most two words between."""
    gap = r"""\.?(?:[ _-]\p{Ll}++){0,2}[ :=#"'(<]*+\z"""
    return (
        left_context.rlike(rf"(?<!\p{{L}}){_any_word_pattern(cues)}{gap}")
        if cues
        else False
    )


def _extract_digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _is_ip(value: Column) -> Column:
    return value.rlike(
        r"^(?:0*+(?:25[0-5]|2[0-4][0-9]|1[0-9]{2}|[0-9]{0,2})(?:\.|\z)){4}\z"
    )


def _is_card(value: Column) -> Column:
    def luhn_term(digit: Column, index: Column) -> Column:
        doubled = F.translate(digit, "0123456789", "0246813579")
        return F.when(index % 2 == 1, doubled).otherwise(digit).cast("int")

    terms = F.transform(F.split(F.reverse(_extract_digits(value)), ""), luhn_term)
    return F.when(
        F.length(_extract_digits(value)).between(12, 19), total(terms) % 10 == 0
    ).otherwise(False)


def _is_phone(value: Column) -> Column:
    return F.length(_extract_digits(value)).between(9, 15)


def _is_iban(value: Column) -> Column:
    def update_checksum(remainder: Column, char: Column) -> Column:
        number = F.conv(char, 36, 10).cast("int")
        return (remainder * F.when(number > 9, 100).otherwise(10) + number) % 97

    rotated = F.regexp_replace(F.replace(value, F.lit(" ")), "^(.{4})(.*)", "$2$1")
    return F.aggregate(F.split(rotated, ""), F.lit(0), update_checksum) == 1


PII_KINDS = (
    PiiKind(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        sign="at_sign",
        is_valid=lambda _: F.lit(True),
        certain=True,
        ends=_TOP_LEVEL_DOMAINS,
        cues=("contact", "correo", "courriel", "email", "mail", "mailto", "write"),
    ),
    PiiKind(
        "ip",
        r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
        is_valid=_is_ip,
        certain=True,
        cues=("address", "client", "host", "ip", "server"),
    ),
    PiiKind(
        "card",
        r"[0-9](?:[\x20-]?[0-9])++",
        is_valid=_is_card,
        certain=True,
        starts="(?=.{12})(?:3[47]|4|5[1-5]|6011|65)",
        cues=("amex", "card", "carte", "karte", "mastercard", "tarjeta", "visa"),
    ),
    PiiKind(
        "phone",
        r"\+[0-9][\x20().0-9-]+[0-9]",
        is_valid=_is_phone,
        certain=True,
        starts=r"\+(?:1|3[1-49]|4[1349]|52|61|81|86|91)",
        cues=(
            "call",
            "fax",
            "mobile",
            "phone",
            "tel",
            "telefon",
            "teléfono",
            "téléphone",
        ),
    ),
    PiiKind(
        "tel",
        r"(?<![\w+-])(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}(?![\w-])",
        is_valid=lambda value: F.when(value.rlike(r"^\(?[01]"), False).when(
            value.rlike("[(-]"), True
        ),
        cues=(
            "call",
            "fax",
            "mobile",
            "phone",
            "tel",
            "telefon",
            "teléfono",
            "téléphone",
        ),
    ),
    PiiKind(
        "ssn",
        r"(?<![\w-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![\w-])",
        is_valid=lambda value: ~value.rlike("^(?:000|666|9)|-00-|0000$"),
        cues=("security", "ssn", "taxpayer"),
    ),
    PiiKind(
        "iban",
        r"\b[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?\b",
        is_valid=_is_iban,
        cues=("account", "compte", "cuenta", "iban", "konto"),
    ),
    PiiKind(
        "secret",
        r"(?<![\w-])(?=[A-Za-z_-]*+[0-9])(?=[0-9_-]*+[A-Za-z])[\w-]{20,}+",
        starts="AIza|AKIA|ghp_|glpat-|sk-|sk_live_|xox[bp]-",
        cues=("apikey", "bearer", "key", "passwd", "password", "secret", "token"),
    ),
    PiiKind(
        "birthdate",
        r"\b(?:[0-9]{4}-[0-9]{2}-[0-9]{2}|[0-9]{1,2}[./][0-9]{1,2}[./][0-9]{4})\b",
        cues=(
            "birth",
            "birthday",
            "born",
            "dob",
            "geboren",
            "nacida",
            "nacido",
            "né",
            "née",
        ),
    ),
    PiiKind(
        "address",
        r"(?<![\w.-])[0-9]{1,5}(?: \p{Lu}\p{Ll}++){2,4}",
        ends=_STREET_TYPES,
        cues=("address", "lives", "living", "resides", "ship"),
    ),
    PiiKind(
        "name",
        r"\p{Lu}(?<!\p{L}.)\p{Ll}++ (?:\p{Lu}\. )?\p{Lu}\p{Ll}++(?! \p{Lu}\p{Ll})",
        sign=None,
        starts=_any_word_pattern(_GIVEN_NAMES),
        false_starts=_any_word_pattern(STOP_WORDS),
        ends=_SURNAMES,
        false_ends=_NON_PERSON_WORDS,
        cues=(
            "dear",
            "dr",
            "frau",
            "herr",
            "madame",
            "monsieur",
            "mr",
            "mrs",
            "ms",
            "name",
        ),
    ),
)
