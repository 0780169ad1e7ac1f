"""Expressions over free text."""

# This byte never occurs in valid UTF-8, so the separator cannot collide with field content.
FIELD_SEPARATOR = "string(X'FF')"

# Matches a year from 1900 to 2099 with no adjacent digits.
YEAR_PATTERN = "(?<![0-9])(?:19|20)[0-9]{2}(?![0-9])"


def literal(text: str) -> str:
    """Quote text as a SQL string literal, escaping ``${...}`` to prevent variable substitution."""
    escaped = text.replace("\\", "\\\\").replace("'", "\\'").replace("${", "$\\{")
    return f"'{escaped}'"


def empty_to_null(text: str) -> str:
    """Convert empty strings to null. Whitespace is preserved."""
    return f"if({text} = '', NULL, {text})"


def lower_case(text: str) -> str:
    """Convert text to lowercase using Unicode rules, regardless of the system locale."""
    return f"collate(lower(collate({text}, 'UNICODE')), 'UTF8_BINARY')"


def digest(*columns: str) -> str:
    """Compute a 32-byte SHA-256 digest to compare text columns without shuffling their contents.

    Null and the empty string produce the same digest.
    """
    fields = ", ".join(f"coalesce({text}, '')" for text in columns)
    return f"unhex(sha2(concat_ws({FIELD_SEPARATOR}, {fields}), 256))"


def vintage(title: str, winery: str) -> str:
    """Extract the first year from a title, ignoring any year in a leading winery name."""
    stripped_title = f"if(startswith({title}, {winery}), substr({title}, length({winery}) + 1), {title})"
    return f"int(regexp_substr({stripped_title}, {literal(YEAR_PATTERN)}))"
