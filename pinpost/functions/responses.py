"""Fields of reverse-geocoding requests and responses, read from JSON text.

Documents are parsed once into Spark's binary VARIANT type; every field is
then read with ``try_variant_get``, which yields null for absent keys, JSON
nulls and values of another shape instead of failing the job.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The five attributes taken from a candidate, with their types.
CANDIDATE_FIELDS = (("postcode", "string"), ("country", "string"), ("admin_district", "string"),
                    ("nhs_ha", "string"), ("distance", "double"))


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse(text) -> Column:
    """JSON text to VARIANT; null when the text is null or not valid JSON."""
    return F.try_parse_json(_col(text))


def is_object(v) -> Column:
    """True when a VARIANT holds a JSON object (``{}`` included); never null.
    A struct without fields takes any object and copies none of its values."""
    return F.coalesce(F.try_variant_get(_col(v), "$", "struct<>").isNotNull(), F.lit(False))


def array_at(v, path: str) -> Column:
    """The JSON array at ``path`` as ``array<variant>``; null when absent,
    null or not an array."""
    return F.try_variant_get(_col(v), path, "array<variant>")


def field(v, path: str, type_: str) -> Column:
    return F.try_variant_get(_col(v), path, type_)


def request_geolocations(request_text) -> Column:
    """The ``geolocations`` array of a request document."""
    return array_at(parse(request_text), "$.geolocations")


def first_candidate(item) -> list[Column]:
    """Postcode, country, admin_district, nhs_ha and distance of element 0 of
    an item's candidate list; nulls when the list is null or empty, or its
    first element is not an object.  Later candidates are never looked at."""
    return [field(item, f"$.result[0].{name}", type_).alias(name) for name, type_ in CANDIDATE_FIELDS]
