import hashlib
import hmac
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from cryoledger.functions import parsing
from cryoledger.functions.codes import decode
from cryoledger.functions.pseudonyms import hmac_sha256
from tests.support.tables import make_dataframe

VALID_INPUTS = {
    parsing.whole_number: {"7": 7, " +007 ": 7, "-7.00": -7, "9" * 18: 10**18 - 1},
    parsing.decimal_number: {"1.5": 1.5, " -2E3 ": -2000.0, ".5": 0.5, "7.": 7.0},
    parsing.boolean: {"1": True, " tRuE": True, "0": False, "FALSE ": False},
    parsing.seconds_of_day: {"00:00:00": 0, "23:59:59": 86399},
    parsing.timestamp: {
        "2024-02-29": datetime(2024, 2, 29),
        " 2024-03-10 02:30:59 ": datetime(2024, 3, 10, 2, 30, 59),
        "3/7/2016": datetime(2016, 3, 7),
        "03/07/2016 9:05": datetime(2016, 3, 7, 9, 5),
        "12/31/99": datetime(2099, 12, 31),
    },
}
INVALID_INPUTS = {
    parsing.whole_number: ["7.", "7.5", "1e3", "9" * 19, "7\n", "\t7", "٧", "- 7"],
    parsing.decimal_number: ["NaN", "Infinity", "1d", "0x1p3", "1,5", ".", "1e"],
    parsing.boolean: ["yes", "t", "2", "1.0", "falſe"],
    parsing.seconds_of_day: ["24:00:00", "9:30:00", "09:30", " 09:30:00", "09:60:00"],
    parsing.timestamp: [
        "2023-02-29",
        "2024-1-5",
        "2024-01-05 10:00",
        "2024-01-05 23:59:60",
        "2024-01-05T10:00:00",
        "0000-01-01",
        "13/1/2024",
        "1/5/2024 24:00",
        "1/5/24 9:00",
        "1/5/024",
        "5/2024",
    ],
}


@pytest.mark.parametrize("parser", VALID_INPUTS, ids=lambda parser: parser.__name__)
def test_parsers_accept_valid_formats_and_return_null_otherwise(spark, parser):
    expected = VALID_INPUTS[parser] | dict.fromkeys(
        [*INVALID_INPUTS[parser], "", " ", None]
    )
    input_df = make_dataframe(spark, "text string", [(text,) for text in expected])
    assert dict(input_df.select("text", parser("text")).collect()) == expected


def test_decode_falls_back_to_numeric_string_for_unknown_codes(spark):
    codes_df = make_dataframe(
        spark, "code string", [("1.0",), ("05",), ("-0",), (None,)]
    )
    labels_df = codes_df.select(
        "code", decode(parsing.whole_number("code"), {0: "No", 1: "Yes"})
    )
    assert dict(labels_df.collect()) == {
        "1.0": "Yes",
        "05": "5",
        "-0": "No",
        None: None,
    }


# These are dummy secrets used only in this test.
@pytest.mark.parametrize("secret", ["shört", "longer than one block " * 4])
def test_hmac_matches_stdlib_and_does_not_leak_key_in_query_plan(spark, secret):
    hashed_df = spark.range(3).select(
        "id", hmac_sha256(spark, F.expr("string(id)"), secret)
    )
    assert dict(hashed_df.collect()) == {
        n: hmac.new(secret.encode(), str(n).encode(), hashlib.sha256).hexdigest()
        for n in range(3)
    }
    plan = hashed_df._jdf.queryExecution().toString()
    assert "5C5C5C5C" not in plan.upper() and "36363636" not in plan
