"""Parse address text into components that can be compared individually."""

from collections.abc import Callable
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_list,
    create_map,
    get,
    lit,
    min_by,
    posexplode,
    regexp_extract,
    replace,
    size,
    sort_array,
    struct,
    transform,
    upper,
    when,
)

from parcelweave.functions.text import null_if_empty, words
from parcelweave.operators.skew import lookup_join

COMPONENTS = (
    "house",
    "unit",
    "direction",
    "street",
    "street_type",
    "city",
    "state",
    "zip",
)
TERM_KINDS = ("unit", "direction", "street_type", "city", "state")
MAX_INLINE_TERMS = 1000

# House number (e.g. 120, 120B or 120-124), ZIP code, and unit prefix (as in #12).
_HOUSE_PATTERN = r"^([0-9]+)(?:[A-Z]|-[0-9]+)?\z"
_ZIP_PATTERN = r"^[0-9]{5}\z"
_UNIT_SIGN = "#"


class Vocabulary:
    """Lookup table of address terms, with columns ``term``, ``term_kind`` and ``short_form``.

    Up to ``MAX_INLINE_TERMS`` terms are inlined to avoid a shuffle. Larger vocabularies use a join.
    """

    def __init__(self, terms: DataFrame):
        self._terms = terms.select("term", "term_kind", "short_form")
        first_rows = self._terms.take(MAX_INLINE_TERMS + 1)
        self._inline = (
            frozenset(first_rows) if len(first_rows) <= MAX_INLINE_TERMS else None
        )

    def standardize(self, records: DataFrame) -> DataFrame:
        """Parse ``address`` into the ``COMPONENTS`` and ``wording`` columns, null where absent.

        The house number comes first and the ZIP code last. Other tokens may be in any order, since
        the source layers differ: the first known term of each kind is used, and unknown tokens form
        the street. ``wording`` holds all tokens in upper case, before removal or abbreviation.
        """
        parsed_df = records
        for columns in _splitting_steps():
            parsed_df = parsed_df.select("*", *columns)
        if self._inline is None:
            parsed_df = parsed_df.join(
                self._joined_components(parsed_df), "gid", "left"
            )
        else:
            parsed_df = parsed_df.select("*", *_inline_components(self._inline))
        normalized_text = null_if_empty(array_join("_words", " ")).alias("wording")
        return parsed_df.select(*records.columns, *COMPONENTS, normalized_text)

    def _joined_components(self, parsed_df: DataFrame) -> DataFrame:
        token = col("term")
        kind = coalesce("term_kind", when(token.startswith(_UNIT_SIGN), "unit"))
        normalized_token = coalesce("short_form", token)
        street_tokens = sort_array(
            collect_list(when(kind.isNull(), struct("place", token)))
        )
        tokens_df = parsed_df.select(
            "gid", posexplode("_middle").alias("place", "term")
        )
        return (
            lookup_join(tokens_df, self._terms, ["term"], "left")
            .groupBy("gid")
            .agg(
                null_if_empty(array_join(street_tokens["term"], " ")).alias("street"),
                *(
                    min_by(normalized_token, when(kind == k, col("place"))).alias(k)
                    for k in TERM_KINDS
                ),
            )
        )


@cache
def _splitting_steps() -> list[list[Column]]:
    """Return projections that derive ``_words``, then ``house`` and ``zip``, then ``_middle``."""
    cleaned_address = replace(replace(upper("address"), lit(".")), lit(","))
    tokens = col("_words")
    num_tokens = size("_words")
    house = null_if_empty(regexp_extract(get(tokens, 0), _HOUSE_PATTERN, 1))
    last_token = get(tokens, num_tokens - 1)
    has_house, has_zip = (
        col(name).isNotNull().cast("int") for name in ("house", "zip")
    )
    return [
        [words(cleaned_address).alias("_words")],
        [
            house.alias("house"),
            when((num_tokens > 1) & last_token.rlike(_ZIP_PATTERN), last_token).alias(
                "zip"
            ),
        ],
        [
            F.slice(tokens, has_house + 1, num_tokens - has_house - has_zip).alias(
                "_middle"
            )
        ],
    ]


@cache
def _inline_components(terms: frozenset[tuple[str, str, str]]) -> list[Column]:
    def make_term_filter(
        known_terms: list[str], include_units: bool
    ) -> Callable[[Column], Column]:
        return lambda token: token.isin(known_terms) | (
            lit(include_units) & token.startswith(_UNIT_SIGN)
        )

    def extract_first_term(kind: str) -> Column:
        short_forms = {
            term: form for term, term_kind, form in sorted(terms) if term_kind == kind
        }
        short_form_map = create_map(
            *(lit(text) for pair in short_forms.items() for text in pair)
        )
        matches = F.filter(
            "_middle", make_term_filter(list(short_forms), kind == "unit")
        )
        if short_forms:
            matches = transform(
                matches, lambda token: coalesce(short_form_map[token], token)
            )
        return get(matches, 0).alias(kind)

    is_term = make_term_filter(sorted(term for term, _, _ in terms), include_units=True)
    street = array_join(F.filter("_middle", lambda token: ~is_term(token)), " ")
    return [null_if_empty(street).alias("street"), *map(extract_first_term, TERM_KINDS)]
