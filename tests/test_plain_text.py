"""Plain-text rules flag the same rows as hand-written SQL, or are rejected. All rows and contacts are synthetic."""

import random
import re
from datetime import datetime
from decimal import Decimal

import pytest

from assayer import Table
from assayer.operators.frames import create_local_dataframe
from assayer.user_rules.conditions import apply_user_rules
from assayer.user_rules.phrases import PHRASES
from assayer.user_rules.plain_text import translate_sentences

VALUES = {
    "order_id bigint": [1, 2, 3],
    "customer_id bigint": [7],
    "amount decimal(12,2)": list(
        map(
            Decimal,
            "-1 0 2 9 22.5 60 101 1500 1500.01 5000.5 5001 1999999 2000000".split(),
        )
    ),
    "weight_kg double": [
        -1.0,
        0.0,
        1.0,
        2.5,
        3.0,
        30.0,
        100.0,
        101.0,
        999.0,
        2999.0,
        3000.0,
        3001.0,
    ],
    "distance_km int": [-2, -1, 9, 10, 1000, 1001, 1500, 1501, 2001],
    "remaining_km int": [-1, 0, 1],
    "temperature_c double": [-31.0, -30.0, 0.0, 60.0, 61.0],
    "country_code string": ["DE", "de ", "AT", "DEU", "D"],
    "currency string": ["EUR", "PLN", "CHF"],
    "service_level string": ["EXPRESS", "ECONOMY"],
    "status string": ["NEW", "Sent", "one", "LOST", "CANCELLED", "lost and found"],
    "email string": ["", " ", "a@b.example", "a@b.test", "nobody"],
    "phone string": ["", "+999 123"],
    "remarks string": [
        "",
        "n/a",
        "# no $1 %s",
        "a; no delivery",
        "à l'étage \\",
        "x" * 501,
    ],
    "created_at timestamp_ntz": [
        datetime(2017, 1, 1),
        datetime(2018, 1, 1, 12),
        datetime(2999, 1, 1),
    ],
}
NO_EMAIL = "coalesce(trim(email), '') = ''"
NO_PHONE = "coalesce(phone, '') = ''"

EXPECTED_CONDITIONS = {
    "Charges are never negative.": "amount < 0",
    "Temperatures must be negative.": "temperature_c >= 0",
    "Find orders with a negative amount": "amount < 0",
    "Amounts must not exceed 5000.50.": "amount > 5000.5",
    "Amounts must be below 2 million.": "amount >= 2000000",
    "Amounts should be at most 1.5 thousand.": "amount > 1500",
    "Weights must be under 3 tonnes.": "weight_kg >= 3000",
    "The weight must be more than 2500 grams.": "weight_kg <= 2.5",
    "Weight should be between 1 and 3 tonnes": "weight_kg NOT BETWEEN 1000 AND 3000",
    "Temperatures must be between -30 and 60 degrees Celsius.": "temperature_c NOT BETWEEN -30 AND 60",
    "The distance may not exceed 1,500 km.": "distance_km > 1500",
    "The remaining distance is at least zero": "remaining_km < 0",
    "remaining_km cannot be less than 0": "remaining_km < 0",
    "No distance is below -1": "distance_km < -1",
    "Countries are written as two letters": "length(country_code) <> 2",
    "Remarks can't be longer than 500 characters": "length(remarks) > 500",
    "  THE EMAIL MUST NOT BE MISSING  ": NO_EMAIL,
    "The phone must be empty.": "phone <> ''",
    "The phone is required.": NO_PHONE,
    "Find orders where the email is not missing.": f"NOT {NO_EMAIL}",
    "Show remarks that are null or empty": "coalesce(remarks, '') = ''",
    "Every order has a customer": "customer_id IS NULL",
    "Mail addresses must hold an at sign": "email NOT LIKE '%@%'",
    'Remarks never start with "# no $1 %s"': "remarks LIKE '#%'",
    'Find rows whose remarks contain "l\'étage \\".': "remarks LIKE 'à%'",
    "Find rows whose remarks contain '; no delivery'.": "remarks LIKE 'a;%'",
    "Status is one of 'NEW', 'Sent' or 'one'": "status NOT IN ('NEW', 'Sent', 'one')",
    "The status must not be 'NEW' or 'LOST'.": "status IN ('NEW', 'LOST')",
    "The currency must be EUR, PLN or USD.": "currency = 'CHF'",
    "Find rows whose currency is neither EUR nor PLN.": "currency = 'CHF'",
    "Nothing is created in the future": "year(created_at) = 2999",
    "Find orders created before 2018-01-01": "year(created_at) = 2017",
    "Amounts are above 0 and less than or equal to 9": "amount <= 0 OR amount > 9",
    "The amount is positive and the weight is below 100": "amount <= 0 OR weight_kg >= 100",
    "Find weights below 0 or above 100": "weight_kg < 0 OR weight_kg > 100",
    "Find rows where the weight is zero or negative.": "weight_kg <= 0",
    "The weight must not be negative or zero.": "weight_kg <= 0",
    "The amount must be no more than 9 or missing": "amount > 9",
    "Find orders whose status is 'lost and found' and that have no email": f"status LIKE 'lost %' AND {NO_EMAIL}",
    "The amount must not be negative; the distance must not be missing.": "amount < 0 OR distance_km IS NULL",
    "Orders must have a phone or an email.": f"{NO_PHONE} AND {NO_EMAIL}",
    "Orders must have both a phone and an email.": f"{NO_PHONE} OR {NO_EMAIL}",
    "Find orders without a phone or an email": f"{NO_PHONE} AND {NO_EMAIL}",
    "Express orders must have an amount above 2": "service_level = 'EXPRESS' AND amount <= 2",
    "Non-express orders must have an email.": f"service_level = 'ECONOMY' AND {NO_EMAIL}",
    "Orders that are not cancelled must have an amount.": "status <> 'CANCELLED' AND amount IS NULL",
    "Find lost economy orders with a negative amount": "status = 'LOST' AND service_level = 'ECONOMY' AND amount < 0",
    "DE orders must have an email.": f"country_code IN ('DE', 'de ') AND {NO_EMAIL}",
    "Find AT orders": "country_code = 'AT'",
    "The amount of CHF orders must be above 60.": "currency = 'CHF' AND amount <= 60",
    "If the distance is over 1000 km, the amount must be at least 50.": "distance_km > 1000 AND amount < 50",
    "The weight must not exceed 100 kg unless the currency is EUR.": "weight_kg > 100 AND currency <> 'EUR'",
    "Rows with a negative amount must have a phone.": f"amount < 0 AND {NO_PHONE}",
}

# Maps (column, phrase) to the equivalent SQL predicate. Each is tested as both a constraint and a search.
PREDICATES = {
    ("country", "be longer than 2 characters"): "length(#) > 2",
    ("country", "be shorter than 2 characters"): "length(#) < 2",
    ("country", "be at least 2 characters long"): "length(#) >= 2",
    ("country", "be at most 2 letters"): "length(#) <= 2",
    ("country", "be between 2 and 3 characters"): "length(#) IN (2, 3)",
    ("country", "be exactly two characters long"): "length(#) = 2",
    ("created_at", "be after 2018-01-01"): "year(#) > 2018",
    ("created_at", "be on or before 2018-01-01"): "year(#) <= 2018",
    ("created_at", "be before 2018-01-01"): "year(#) < 2018",
    ("created_at", "be on or after 2018-01-01"): "year(#) >= 2018",
    ("created_at", "be in the future"): "year(#) = 2999",
    ("amount", "be between 0 and 9"): "# IN (0, 2, 9)",
    ("amount", "be above 9"): "# > 9",
    ("amount", "be below 9"): "# < 9",
    ("amount", "be 9 or more"): "# >= 9",
    ("amount", "be up to 9"): "# <= 9",
    ("amount", "be negative"): "# < 0",
    ("amount", "be positive"): "# > 0",
    ("email", "be valid"): "# LIKE 'a@%'",
    ("email", "be invalid"): "# NOT LIKE 'a@%'",
    ("email", "start with 'no'"): "# = 'nobody'",
    ("email", "end with '.test'"): "# = 'a@b.test'",
    ("email", "contain '@'"): "# LIKE '%@%'",
    ("amount", "be zero"): "# = 0",
    ("amount", "be 0, 2 or 60"): "# IN (0, 2, 60)",
    ("status", "be 'Sent'"): "# = 'Sent'",
    ("status", "be 'Sent' or 'sent' or 'NEW'"): "# IN ('Sent', 'NEW')",
    ("status", "be cancelled"): "# = 'CANCELLED'",
    ("remarks", "be a placeholder"): "# IN ('', 'n/a')",
    ("email", "be blank"): NO_EMAIL,
    ("email", "be filled"): f"NOT {NO_EMAIL}",
    ("amount", "be missing"): "# IS NULL",
    ("amount", "be present"): "# IS NOT NULL",
}
POLARITY_TEMPLATES = {
    "The {} must {}": "NOT ({})",
    "The {} must not {}": "{}",
    "Find rows whose {} does {}": "{}",
}
POLARITY_TEMPLATES["Find rows whose {} does not {}"] = "NOT ({})"
EXPECTED_PHRASE_CONDITIONS = {
    template.format(name, phrase): sql_template.format(
        predicate.replace("#", name.replace("country", "country_code"))
    )
    for (name, phrase), predicate in PREDICATES.items()
    for template, sql_template in POLARITY_TEMPLATES.items()
}

EXPECTED_REJECTIONS = {
    None: "no_sentence",
    " ": "no_sentence",
    "The loyalty tier is required": "no_column",
    "Every order must have a tier": "no_column",
    "Find orders with a negative height": "no_column",
    "The amount is positive and the height is below 5": "no_column",
    "Scans must have an email": "no_column",
    **dict.fromkeys(
        [
            "Make the data nice",
            "Weights must be reasonable.",
            "The amount must be less than",
            "The email must be unique.",
            "The status must be REASONABLE",
            "The status must be cancelled or plausible",
            "The amount must not exceed the weight.",
            "Platinum orders must have an email.",
            "Weights must be under 3 km.",
            "Weights must be under 3 pounds.",
            "Amounts must be under 1,5",
            "Amounts must be between 1 and 2 million",
            "Find orders created before 2018-02-30",
            "Amounts are not negative unless refunded",
            "The amount is positive and the customer is happy",
            "Amounts are never negative, so no money gets lost",
            "Find orders that have no email; ask Ops",
            "Amounts may be negative",
            "Amounts are not always positive",
            "Not every order has an email",
            "The email is not required",
            "No email is required",
            "Orders do not need an email",
            "The email does not have to be present",
            "The amount must not be negative and above 5",
            "The amount must be positive and below 5 or missing",
            "The email must contain 'a' and 'b'",
            "The email must contain 'a' or 'b'",
            "Find negative amounts and negative weights",
            "Find orders",
        ],
        "no_condition",
    ),
}


def make_sentences_df(spark, sentences):
    return create_local_dataframe(
        spark, enumerate(sentences), "rule_id bigint, sentence string"
    )


@pytest.fixture(scope="module")
def orders(spark):
    rng = random.Random(4)
    rows = [
        [rng.choice([None, *values]) for values in VALUES.values()] for _ in range(3000)
    ]
    return Table("orders", create_local_dataframe(spark, rows, ", ".join(VALUES)))


@pytest.fixture(scope="module")
def readings(spark, orders):
    scans = Table("parcel_scans", spark.range(3).toDF("scan_id"))
    sentences_df = make_sentences_df(
        spark, [*EXPECTED_CONDITIONS, *EXPECTED_PHRASE_CONDITIONS, *EXPECTED_REJECTIONS]
    )
    return {
        row.sentence: row
        for row in translate_sentences(sentences_df, [orders, scans]).collect()
    }


@pytest.mark.parametrize(
    "meanings",
    [EXPECTED_CONDITIONS, EXPECTED_PHRASE_CONDITIONS],
    ids=["sentences", "every phrase either way"],
)
def test_translated_rules_flag_same_rows_as_expected_sql(orders, readings, meanings):
    assert [
        sentence for sentence in meanings if readings[sentence].status != "translated"
    ] == []
    flag_exprs = [
        f"array(({readings[sentence].rule}) IS TRUE, ({sql}) IS TRUE)"
        for sentence, sql in meanings.items()
    ]
    results = dict(zip(meanings, zip(*orders.frame.selectExpr(*flag_exprs).collect())))
    is_match = {
        sentence: set(map(tuple, flags)) == {(True, True), (False, False)}
        for sentence, flags in results.items()
    }
    assert {
        sentence: readings[sentence].rule
        for sentence in meanings
        if not is_match[sentence]
    } == {}
    assert all(
        readings[text].rule_display_name
        and len(readings[text].rule_description.split()) > 9
        for text in meanings
    )


def test_every_phrase_template_is_covered(readings):
    rules = [readings[sentence].rule for sentence in EXPECTED_PHRASE_CONDITIONS]
    for template in (
        sql for phrase in PHRASES for sql in (phrase.condition, phrase.opposite)
    ):
        pattern = ".+".join(map(re.escape, re.split(r"#|\$[12]", template)))
        assert any(re.fullmatch(pattern, rule) for rule in rules), template


def test_rejects_sentences_that_cannot_be_fully_parsed(readings):
    assert {
        sentence: readings[sentence].rule or readings[sentence].status
        for sentence in EXPECTED_REJECTIONS
    } == EXPECTED_REJECTIONS
    assert readings["Platinum orders must have an email."].unknown_words == "Platinum"


def test_rule_is_scoped_by_table_name_and_rare_value_in_high_cardinality_column(spark):
    df = spark.range(50_000).selectExpr(
        "id", "IF(id < 3, 'EXPRESS', concat('S', id)) AS service", "'' AS email"
    )
    tables = [Table("orders", df), Table("quotes", df)]
    rules_df = translate_sentences(
        make_sentences_df(spark, ["Express orders must have an email"]), tables
    )
    assert apply_user_rules(rules_df, tables).coverage().collect() == [
        (0, "orders", "Failed", 3, None)
    ]
