"""Expressions for identifying trading parties and classifying trades as buys or sells."""

from lockstep.functions.sql import map_literal
from lockstep.functions.text import IGNORE_CASE, normalize_text, matches, strip

# Trade side for each Form 4 transaction code.
US_SIDES = {"P": "buy", "A": "buy", "C": "buy", "S": "sell", "D": "sell", "F": "sell"}

# English and Swedish keywords that identify the trade side in the register's nature column.
FI_SIDE_WORDS = {
    "buy": ("acquisition", "purchase", "förvärv", "köp"),
    "sell": ("sale", "disposal", "försälj", "avyttr"),
}

# Legal forms and company keywords that mark an owner's name as corporate.
CORPORATE_WORDS = (
    "inc corporation corp ltd plc ag nv s.a. gmbh holding holdings group co lp llc llp l.p. l.l.c."
).split()

UNNAMED_US_PARTY = "NAN"

_CORPORATE_WORD = (
    IGNORE_CASE + r"\b(?:" + "|".join(CORPORATE_WORDS).replace(".", r"\.") + r")\b"
)
_THREE_WORDS_IN_CAPITALS = (
    r"(?Us)^(?=.*\p{Upper})(?!.*[\p{Lower}\p{Lt}])\s*+\S++\s++\S++\s++\S"
)
# Two or three capitalized words, with an optional dotted initial after the first.
_PERSONAL_NAME = r"(?U)^[A-Z][a-z]+(?:\s+[A-Z]\.)?(?:\s+[A-Z][a-z]+){1,2}\z"


def us_party(buyer: str) -> str:
    """Build a US party key. All trades with a null buyer share one placeholder key."""
    return f"coalesce({normalize_text(buyer)}, '{UNNAMED_US_PARTY}')"


def is_named(party: str) -> str:
    """Check that a US party key is neither the placeholder nor empty."""
    return f"{party} NOT IN ('{UNNAMED_US_PARTY}', '')"


def fi_party(buyer: str, associated: str) -> str:
    """A register party's identity. A manager and a closely associated person are different parties."""
    suffix = f"if({associated} != '', concat(' / ', {normalize_text(associated)}), '')"
    return f"concat(coalesce({normalize_text(buyer)}, ''), {suffix})"


def us_side(code: str) -> str:
    """Map a transaction code to 'buy', 'sell' or null, ignoring case and surrounding whitespace."""
    side_map = map_literal(US_SIDES)
    # Most codes are already clean, so try a direct lookup before normalizing.
    return f"coalesce({side_map}[{code}], {side_map}[{normalize_text(code)}])"


def fi_is_side(nature: str, side: str) -> str:
    """Check whether a register row's transaction nature matches `side`. A row can match both sides."""
    return matches(nature, IGNORE_CASE + "|".join(FI_SIDE_WORDS[side]))


def normalize_status(status: str) -> str:
    """Trim and lowercase a register status."""
    return f"lower({strip(status)})"


def is_corporate(name: str) -> str:
    """Check whether a name contains a company keyword or consists of three or more uppercase words."""
    return f"({matches(name, _CORPORATE_WORD)} OR {matches(name, _THREE_WORDS_IN_CAPITALS)})"


def is_individual(name: str) -> str:
    """Check whether a name matches the personal name pattern and is not corporate. A name can be neither."""
    return f"({matches(name, _PERSONAL_NAME)} AND NOT {is_corporate(name)})"
