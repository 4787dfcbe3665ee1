"""Address parsing and standardization, and revenue by location."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.accents import compose_accents, fold_case_and_accents
from tillhouse.functions.aggregates import orders_and_revenue, sum_columns
from tillhouse.functions.evaluation import evaluate_once, bind_once
from tillhouse.layers.silver import UNKNOWN
from tillhouse.operators.frames import filter_not_null
from tillhouse.operators.lookup import lookup_join
from tillhouse.storage.scratch import materialize

HOUSE_NUMBER_PATTERN = r"\d++[a-z]?(?:[/-]\d++[a-z]?)*+"
STREET_SUFFIX_PATTERN = r"(?:avenue|ave|boulevard|blvd|lane|ln|road|rd|street|st)\.?"

# English and Vietnamese prefix patterns for each address component, matched against lowercased, accent-stripped text.
# The first matching pattern determines the part's role, and the matched prefix is removed from the part's name.
ADDRESS_COMPONENT_PATTERNS = {
    "filler": r"(?:n/?a|none|null|unknown|0|\d{5,6}|[a-z]{2}|[^\p{L}\d]*+|viet ?nam|usa|united states)\z",
    "number": rf"(?:(?:no\.?|so|#) ?)?(?={HOUSE_NUMBER_PATTERN}\z)",
    "box": r"p\.? ?o\.? box ?(?=\d)",
    "flat": r"(?:apartment|apt|flat|room|suite|unit|can ho|phong)\.? ?#?(?=[a-z]?\d\w*+\z)",
    "street": rf"(?:(?:no\.?|so|#) ?)?(?={HOUSE_NUMBER_PATTERN} )|(?=duong |.+ {STREET_SUFFIX_PATTERN}(?: {HOUSE_NUMBER_PATTERN})?\z)",
    "ward": r"(?:ward|phuong|[wp])\.? ?0*(?=\d+[a-z]?\z)|(?:ward|phuong|xa|thi tran) ",
    "district": r"(?:district|dist|quan|q)\.? ?0*(?=\d+\z)|(?:district|dist\.|quan|huyen|thi xa) ",
    "city": r"(?:tp\. ?|tp |thanh pho )(?=\S)",
    "unclear": r"(?=[a-z]\.|.*\d|.+ (?:building|house|tower)\z)",
}

# Street suffix abbreviations mapped to their full forms.
STREET_SUFFIXES = {
    "Ave": "Avenue",
    "Blvd": "Boulevard",
    "Ln": "Lane",
    "Rd": "Road",
    "St": "Street",
}


def standardize_user_addresses(dim_users: DataFrame) -> DataFrame:
    """Parse each user's address into unit, house number, street, ward, district and city, each null if not found.

    Addresses are split on commas, line breaks and spaced dashes, and each part is classified by pattern; quoted notes
    are dropped. The city is the part with a city prefix, or else the only unclassified name after the street, ward and
    district; it is null if there are several candidates. Ward and city spellings that differ only in case, accents or
    Unicode form map to the most frequent variant. A complete address has a street or P.O. box, a ward and a city.
    """
    parts_df = dim_users.select(
        "user_id",
        "address",
        evaluate_once(F.transform(_split_address(), _classify_address_part)).alias(
            "parts"
        ),
    )
    addresses = materialize(
        parts_df.select("user_id", "address", *_extract_address_components())
    )
    standardized_df = _standardize_spelling(
        _standardize_spelling(addresses, addresses, "ward"), addresses, "city"
    )
    has_street_or_po_box = F.col("street").isNotNull() | F.coalesce(
        F.col("unit").startswith("P.O. Box"), F.lit(False)
    )
    is_complete = (
        has_street_or_po_box & F.col("ward").isNotNull() & F.col("city").isNotNull()
    )
    return standardized_df.select(*addresses.columns, is_complete.alias("is_complete"))


def revenue_by_place(fact_orders: DataFrame, dim_users: DataFrame) -> DataFrame:
    """Aggregate sales by each buyer's current city and ward. A missing city or ward is grouped under "Unknown"."""
    buyer_totals = fact_orders.groupBy("user_id").agg(*orders_and_revenue())
    joined_df = buyer_totals.join(
        standardize_user_addresses(dim_users), "user_id", "left"
    ).fillna(UNKNOWN, ["city", "ward"])
    return joined_df.groupBy("city", "ward").agg(
        *sum_columns("orders", "revenue"), F.count("user_id").alias("buyers")
    )


def _split_address() -> Column:
    comma_delimited = F.regexp_replace(
        F.regexp_replace("address", r"[\h\r]++", " "), r" ?[,;\n] ?| - ", ","
    )
    without_notes = F.regexp_replace(
        F.trim(comma_delimited), r'(?<![^,])"[^"]*+(?:"(?![^,])|\z)', ""
    )
    return F.filter(
        F.split(compose_accents(without_notes), ","), lambda part: part != ""
    )


def _classify_address_part(part: Column, place: Column) -> Column:
    def build_part_struct(role: str, name: Column) -> Column:
        return F.struct(
            place.alias("place"),
            F.lit(role).alias("role"),
            F.initcap(name).alias("name"),
        )

    def classify_by_pattern(normalized: Column) -> Column:
        cases = []
        for role, pattern in ADDRESS_COMPONENT_PATTERNS.items():
            prefix_pattern = rf"\A(?:{pattern})"
            name = F.substr(
                part, F.length(F.regexp_extract(normalized, prefix_pattern, 0)) + 1
            )
            cases.append(
                F.when(normalized.rlike(prefix_pattern), build_part_struct(role, name))
            )
        return F.coalesce(*cases, build_part_struct("name", part))

    return bind_once(fold_case_and_accents(part), classify_by_pattern)


def _extract_address_components() -> list[Column]:
    def filter_by_role(*roles: str) -> Column:
        return F.filter("parts", lambda part: part["role"].isin(*roles))

    def get_first(role: str, field: str = "name") -> Column:
        return F.get(filter_by_role(role), 0)[field]

    # An unclassified name is the street if it follows the house number, or is the first of several parts.
    street_index = F.coalesce(
        get_first("number", "place") + 1, F.when(F.size("parts") > 1, 0)
    )
    inferred_street = F.get(
        F.filter(filter_by_role("name"), lambda part: part["place"] == street_index), 0
    )
    street = F.coalesce(F.get(filter_by_role("street"), 0), inferred_street)
    number_pattern = rf"(?i)\A({HOUSE_NUMBER_PATTERN}) | ({HOUSE_NUMBER_PATTERN})\z"
    has_number = street["name"].rlike(
        rf"(?i)\A{HOUSE_NUMBER_PATTERN} | {STREET_SUFFIX_PATTERN} {HOUSE_NUMBER_PATTERN}\z"
    )
    street_name_pattern = (
        rf"(?i)\A{HOUSE_NUMBER_PATTERN} (.*+)|(.*) {HOUSE_NUMBER_PATTERN}\z"
    )
    street_name = F.when(
        has_number, F.regexp_replace(street["name"], street_name_pattern, "$1$2")
    ).otherwise(street["name"])
    street_name = F.regexp_replace(street_name, r"\A(?:Đường|Duong) (?=\D)", "")
    for abbreviation, full_form in STREET_SUFFIXES.items():
        street_name = F.regexp_replace(
            street_name, rf" {abbreviation}\.?\z", f" {full_form}"
        )

    last_classified_index = F.greatest(
        street["place"], F.array_max(filter_by_role("box", "ward", "district")["place"])
    )
    city_candidates = F.filter(
        filter_by_role("name"), lambda part: part["place"] > last_classified_index
    )["name"]
    number_from_street = F.when(
        has_number, F.trim(F.regexp_extract(street["name"], number_pattern, 0))
    )
    components = {
        "unit": F.coalesce(
            F.concat(F.lit("P.O. Box "), get_first("box")),
            F.concat(F.lit("Apt "), F.upper(get_first("flat"))),
        ),
        "house_number": F.upper(F.coalesce(number_from_street, get_first("number"))),
        "street": street_name,
        "ward": F.concat(F.lit("Ward "), get_first("ward")),
        "district": F.concat(F.lit("District "), get_first("district")),
        "city": F.coalesce(
            get_first("city"),
            F.when(F.size(city_candidates) == 1, F.get(city_candidates, 0)),
        ),
    }
    return [value.alias(name) for name, value in components.items()]


def _standardize_spelling(
    df: DataFrame, addresses: DataFrame, column: str
) -> DataFrame:
    spelling_counts = (
        filter_not_null(addresses, column)
        .groupBy(F.col(column).alias("spelling"))
        .count()
    )
    variant_window = Window.partitionBy(
        fold_case_and_accents(F.col("spelling"))
    ).orderBy(F.desc("count"), F.desc("spelling"))
    canonical_spellings = spelling_counts.select(
        "spelling", F.first("spelling").over(variant_window).alias(column)
    )
    return lookup_join(
        df.withColumnRenamed(column, "spelling"), canonical_spellings, "spelling"
    ).drop("spelling")
