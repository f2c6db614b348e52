"""Column expressions that split one CSV line into fields, entirely inside the JVM.

The line grammar: fields are separated by commas; a field is either free of '"' or wholly
quoted, with any quote inside a quoted field doubled. Anything else (a stray quote, a quote
never closed, text after a closing quote) makes the whole line malformed.

The expressions here are built-in regular-expression and array functions evaluated in the
JVM; no Python runs per line. Lines without any quote skip the regular expressions and
use a plain split.

All patterns use possessive quantifiers over character classes, so matching is linear and
never recurses per character: values thousands of characters long are safe.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A quoted field: opening quote, runs of non-quotes separated by doubled quotes, closing quote.
QUOTED_FIELD = '"[^"]*+(?:""[^"]*+)*+"'
# An unquoted field: no quote and no comma.
BARE_FIELD = '[^",]*+'
FIELD = f"(?:{QUOTED_FIELD}|{BARE_FIELD})"

# A whole line of well-formed fields. \z anchors at the very end, so a trailing carriage
# return after a closing quote is not accepted.
WELL_FORMED_LINE = f"^{FIELD}(?:,{FIELD})*+\\z"

# Applied to ',' + line: every match is one comma plus one raw field (group 1). Each match
# consumes at least the comma, so empty fields are never skipped.
COMMA_FIELD = f",({QUOTED_FIELD}|{BARE_FIELD})"

# The other escape style: inside a quoted field a backslash escapes the next character.
BACKSLASH_QUOTED_FIELD = '"[^"\\\\]*+(?:\\\\.[^"\\\\]*+)*+"'
BACKSLASH_FIELD = f"(?:{BACKSLASH_QUOTED_FIELD}|{BARE_FIELD})"
BACKSLASH_WELL_FORMED_LINE = f"^{BACKSLASH_FIELD}(?:,{BACKSLASH_FIELD})*+\\z"
BACKSLASH_COMMA_FIELD = f",({BACKSLASH_QUOTED_FIELD}|{BARE_FIELD})"

# A line that is empty or holds only white space.
BLANK_LINE = "^\\s*\\z"

DOUBLED = '"'
BACKSLASH = "\\"


def _grammar(escape: str) -> tuple[str, str]:
    if escape == DOUBLED:
        return WELL_FORMED_LINE, COMMA_FIELD
    if escape == BACKSLASH:
        return BACKSLASH_WELL_FORMED_LINE, BACKSLASH_COMMA_FIELD
    raise ValueError("escape must be '\"' (doubled quotes) or '\\\\' (backslash)")


def unquote(field: Column, escape: str = DOUBLED) -> Column:
    """Strips the outer quotes of a quoted field and resolves its escapes; bare fields pass."""
    inner = F.substring(field, F.lit(2), F.length(field) - 2)
    if escape == BACKSLASH:
        resolved = F.regexp_replace(inner, F.lit("\\\\(.)"), F.lit("$1"))
    else:
        resolved = F.replace(inner, F.lit('""'), F.lit('"'))
    return F.when(field.startswith('"'), resolved).otherwise(field)


def is_well_formed(line: Column, escape: str = DOUBLED) -> Column:
    """True when the line follows the field grammar; null for a null line."""
    pattern, _ = _grammar(escape)
    return F.when(F.instr(line, '"') == 0, F.lit(True)).otherwise(line.rlike(pattern))


def csv_fields(line: Column, escape: str = DOUBLED) -> Column:
    """All fields of a well-formed line, unquoted, as array<string>; null when malformed.

    Empty fields are '' (never null), so empty keys group as ''. ``escape`` chooses how a
    quote is written inside a quoted field: doubled (the default) or after a backslash;
    one input uses one style.
    """
    pattern, comma_field = _grammar(escape)
    raw = F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(comma_field), 1)
    return (
        F.when(F.instr(line, '"') == 0, F.split(line, ",", -1))
        .when(line.rlike(pattern), F.transform(raw, lambda f: unquote(f, escape)))
    )


def is_blank(line: Column) -> Column:
    """True for an empty line or one holding only white space."""
    return line.rlike(BLANK_LINE)
