"""PII kinds and their patterns, validators, gazetteers and context cues.

All patterns run in linear time and constant stack space, even on long runs of letters or digits.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    conv,
    forall,
    length,
    lit,
    regexp_replace,
    replace,
    reverse,
    split,
    transform,
    when,
)

# Common given names in English, French, German and Spanish.
_GIVEN_NAMES = """
    Alejandro Alice Ana Andrea Andreas Andrew Anna Anne Anthony Antonio Barbara Camille Carlos
    Carmen Catherine Charles Christian Christine Christopher Claudia Daniel David Elena Elizabeth
    Emily Emma Francisco François George Hannah Hans Isabel Isabelle Jacques James Jane Javier Jean
    Jennifer Jessica John José Joseph Juan Julia Jürgen Karen Klaus Laura Linda Lisa Lucía Luis
    Lukas Manuel Margaret Maria María Marie Mary Matthew Michael Michel Miguel Monika Nancy Nathalie
    Nicolas Olivia Pablo Patricia Paul Peter Petra Philippe Pierre Richard Robert Sabine Sarah
    Sophie Stefan Steven Susan Thomas Ursula William Wolfgang
"""
# Words that mark a capitalised phrase as an organisation, a place or a title.
_NON_PERSON_WORDS = """
    Airport Avenue Bank Bay Bridge Center Church City College Commons Company Corporation County
    Foundation General Hospital Hotel Inc Institute Island Lake Library License Ltd Museum National
    Park Press Prize Public River Road School Square Station Street University Version
"""
# Street name prefixes and suffixes.
_STREET_TYPES = (
    "Ave Avenida Avenue Blvd Boulevard Calle Court Drive Lane Rd Road Rue St Street Way"
)
# IBAN country codes.
_IBAN_COUNTRIES = "AT BE CH CZ DE DK ES FI FR GB GR HU IE IT LU NL NO PL PT RO SE"
# Words that precede a name but are not part of it.
_SALUTATIONS = "Contact Dear Doctor Dr Frau Hello Herr Hi Madame Monsieur Mr Mrs Ms Prof Señor Señora"


def regex_alternation(words: str) -> str:
    """Build a regex that matches any of the whitespace-separated ``words``."""
    return f"(?:{'|'.join(words.split())})"


@dataclass(frozen=True)
class DeterministicKind:
    """A kind whose pattern matches are always PII if they pass validation."""

    name: str
    pattern: str
    check: Callable[[Column], Column]
    #: A character present in every match, used as a prefilter to skip the regex for most texts.
    telltale: str = ""


@dataclass(frozen=True)
class AmbiguousKind:
    """A kind whose pattern only generates candidates. The other fields configure the labelers."""

    name: str
    pattern: str
    #: Context words that indicate this kind when they precede a candidate.
    cues: str
    #: A stricter pattern that real values usually match.
    usual_form: str | None = None
    check: Callable[[Column], Column] | None = None
    #: Gazetteer patterns that trigger a positive and a negative vote, respectively.
    listed: str | None = None
    excluded: str | None = None


def extract_digits(value: Column) -> Column:
    """Remove all characters except ASCII digits."""
    return regexp_replace(value, "[^0-9]", "")


def _digit_count_between(
    min_digits: int, max_digits: int
) -> Callable[[Column], Column]:
    return lambda value: length(extract_digits(value)).between(min_digits, max_digits)


def _passes_luhn(value: Column) -> Column:
    def weight_digit(digit: Column, position: Column) -> Column:
        number = digit.cast("int")
        return when(position % 2 == 0, number).otherwise(
            2 * number - 9 * (number > 4).cast("int")
        )

    terms = transform(split(reverse(extract_digits(value)), ""), weight_digit)
    return aggregate(terms, lit(0), lambda acc, term: acc + term) % 10 == 0


def _is_card(value: Column) -> Column:
    return when(_digit_count_between(16, 19)(value), _passes_luhn(value)).otherwise(
        False
    )


def _has_valid_octets(value: Column) -> Column:
    return forall(split(value, r"\."), lambda octet: octet.try_cast("int") <= 255)


def _passes_mod_97(value: Column) -> Column:
    def update_remainder(remainder: Column, character: Column) -> Column:
        number = conv(character, 36, 10).cast("int")
        return (remainder * when(number < 10, 10).otherwise(100) + number) % 97

    rotated = regexp_replace(replace(value, lit(" ")), "^(.{4})(.*)", "$2$1")
    return aggregate(split(rotated, ""), lit(0), update_remainder) == 1


# The first two patterns use lookbehinds to avoid retrying inside a run that already failed to
# match; \G still allows a match to start where the previous one ended.
DETERMINISTIC_KINDS = (
    DeterministicKind(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        lambda _: lit(True),
        telltale="@",
    ),
    DeterministicKind(
        "ip",
        r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}",
        _has_valid_octets,
        telltale=".",
    ),
    DeterministicKind("card", r"[0-9](?:[\x20-]?[0-9])++", _is_card),
    DeterministicKind(
        "phone",
        r"\+[0-9][\x20().0-9-]+[0-9]",
        _digit_count_between(8, 15),
        telltale="+",
    ),
)

_CAPITALISED = r"\p{Lu}\p{Ll}{1,24}+"

# Order matters: if two patterns match at the same position, the earlier kind takes precedence.
AMBIGUOUS_KINDS = (
    AmbiguousKind(
        "spelled_email",
        r"[\w.-]{1,64}+ ?[\[(](?i:at)[\])] ?[\w-]{1,63}+"
        r"(?:(?:\.| ?[\[(](?i:dot)[\])] ?)[\w-]{1,63}+){1,5}",
        cues="contact correo courriel e-mail email mail write",
        usual_form=r".*[^A-Za-z][A-Za-z]{2,6}",
    ),
    AmbiguousKind(
        "bank_account",
        r"[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){3,7}(?: ?[A-Z0-9]{1,3})?",
        cues="account compte cuenta iban konto",
        check=_passes_mod_97,
        excluded=f"^(?!{regex_alternation(_IBAN_COUNTRIES)})",
    ),
    AmbiguousKind(
        "device_address",
        r"\p{XDigit}{1,4}+(?:::?\p{XDigit}{1,4}+){3,7}",
        cues="address device host ip ipv6 mac",
        usual_form=r"(?:\p{XDigit}{2}:){5}\p{XDigit}{2}|[23fF]\p{XDigit}{3}:.*",
    ),
    AmbiguousKind(
        "national_id",
        r"[0-9]{3}-[0-9]{2}-[0-9]{4}",
        cues="security ssn taxpayer",
        check=lambda value: ~value.rlike("^(?:000|666|9)|-00-|0000$"),
    ),
    AmbiguousKind(
        "birth_date",
        r"[0-9]{4}-[0-9]{2}-[0-9]{2}|[0-9]{1,2}[./][0-9]{1,2}[./][0-9]{4}",
        cues="birth birthday born dob geboren nacida nacido naissance né née",
    ),
    AmbiguousKind(
        "other_card",
        r"[0-9]{13,19}+|[0-9]{4}[ -](?:[0-9]{6}[ -][0-9]{4,5}|[0-9]{4}[ -][0-9]{4}[ -][0-9]{4})",
        cues="amex card carte karte kreditkarte mastercard tarjeta visa",
        check=_passes_luhn,
        # Exclude numbers that lack the prefix of a major card network.
        excluded="^(?!2[2-7]|3[04-8]|4|5[0-8]|6[0-7])",
    ),
    AmbiguousKind(
        "other_phone",
        r"(?:\+[0-9]{1,3} ?)?(?:\([0-9]{2,5}\) ?|[0-9]{2,5}+[ ./-])[0-9]{3,4}[ .-]?[0-9]{3,4}",
        cues="call fax mobile phone tel telefon telephone teléfono tél téléphone",
        usual_form=r"\+.*|\([0-9]{3}\) ?[0-9]{3}-[0-9]{4}|[0-9]{3}([.-])[0-9]{3}\1[0-9]{4}",
    ),
    AmbiguousKind(
        "street_address",
        rf"[0-9]{{1,5}}+(?: {_CAPITALISED}){{2,3}}",
        cues="address adresse dirección lives resides",
        listed=rf" {regex_alternation(_STREET_TYPES)}(?: |$)",
    ),
    AmbiguousKind(
        "secret",
        r"(?=[A-Za-z_-]{0,64}+[0-9])(?=[0-9_-]{0,64}+[A-Za-z])[\w-]{8,256}+|AKIA[A-Z]{16}",
        cues="apikey bearer key passwd password passwort pwd secret token",
        usual_form=r"(?=.*[a-z][A-Z])(?=.*[A-Z][0-9])(?=.*[0-9][a-z])\w{24,}",
        # API key prefixes of well-known services.
        listed="^(?:AIza|AKIA|ASIA|gh[opsu]_|glpat-|sk-|sk_live_|xox[abp]-).{16}",
    ),
    AmbiguousKind(
        "name",
        rf"(?=\p{{Lu}}\p{{Ll}}{{1,24}}+ \p{{Lu}})(?!{regex_alternation(_SALUTATIONS)} )"
        rf"{_CAPITALISED}(?: \p{{Lu}}\.)?(?:[ -]{_CAPITALISED}){{1,2}}",
        cues=f"{_SALUTATIONS.lower()} name nom nombre regards signed sincerely",
        listed=rf"(?:^| ){regex_alternation(_GIVEN_NAMES)} ",
        excluded=rf"(?:^| ){regex_alternation(_NON_PERSON_WORDS)}(?: |$)",
    ),
)

# Every ambiguous candidate starts with a capital, or with an optional word followed by a digit, ":",
# "+" or a bracket. This prefilter avoids trying all the patterns above on ordinary words.
DOUBTFUL_OPENING = r"\p{Lu}|[A-Za-z_.-]{0,64}+(?:[0-9:+]| ?[\[(])"

KIND_NAMES = [kind.name for kind in (*DETERMINISTIC_KINDS, *AMBIGUOUS_KINDS)]
