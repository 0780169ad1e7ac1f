"""Expressions for building geocoder queries and region labels from place names."""

from heliovine.functions.text import literal
from heliovine.schemas import REGION_LEVELS

# Maps each group of characters to its replacement in geocoder queries. Stored geocoder pages are
# looked up by exact query text, so do not change this mapping, including û to o.
SEARCH_REPLACEMENTS = {
    "éêèë": "e",
    "äâáãà": "a",
    "ïíìîı": "i",
    "ôöóòû": "o",
    "ùúü": "u",
    "ñ": "n",
    "çč": "c",
    "šș": "s",
    "ğ": "g",
    "É": "E",
    "Ö": "O",
    "Ž": "Z",
    "Š": "S",
    "’": "'",
    " ": "+",
}


def fold_name(name: str) -> str:
    """Normalize accents, curly apostrophes and spaces for use in a geocoder query."""
    replacements = "".join(
        replacement * len(chars) for chars, replacement in SEARCH_REPLACEMENTS.items()
    )
    translated = f"translate({name}, {literal(''.join(SEARCH_REPLACEMENTS))}, {literal(replacements)})"
    # translate() is slow, so skip it for ASCII names, which only need their spaces replaced.
    spaces_replaced = f"replace({name}, ' ', {literal(SEARCH_REPLACEMENTS[' '])})"
    return f"if(length({name}) = octet_length({name}), {spaces_replaced}, {translated})"


def search_text(*names: str) -> str:
    """Build a geocoder query by normalizing the non-null names and joining them with commas."""
    return f"concat_ws(',', {', '.join(map(fold_name, names))})"


def region_search_text() -> str:
    """Build a region's geocoder query from its most specific level and its country."""
    return search_text("coalesce(region_2, region_1, province)", "country")


def region_label() -> str:
    """Concatenate the region levels with hyphens. Not unique, so never use it as a join key."""
    return f"concat_ws('-', {', '.join(REGION_LEVELS)})"
