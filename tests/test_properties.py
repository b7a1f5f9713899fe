"""Properties of the numeric cleaning rules against Python's decimal module."""

from decimal import ROUND_HALF_EVEN, ROUND_HALF_UP, Decimal

from hypothesis import given, settings
from hypothesis import strategies as st

from bazaar.functions import cleaning as C

number_text = st.builds(
    lambda whole, frac, zeros, lead: f"{'0' * lead}{whole}" + (f".{frac}{'0' * zeros}" if frac is not None else ""),
    st.integers(min_value=0, max_value=10 ** 9),
    st.one_of(st.none(), st.from_regex(r"[0-9]{1,6}", fullmatch=True)),
    st.integers(min_value=0, max_value=3),
    st.integers(min_value=0, max_value=2),
)


def plain(text: str) -> str:
    d = Decimal(text)
    s = format(d.normalize(), "f") if d != 0 else "0"
    return s


@settings(max_examples=5, deadline=None)
@given(st.lists(number_text, min_size=50, max_size=50))
def test_numeric_rules_match_decimal(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "s string")
    rows = df.select(
        "s", C.plain_decimal_text(C.as_decimal("s")).alias("plain"), C.to_money("s").alias("money"),
        C.to_quantity("s").alias("qty")).collect()
    for r in rows:
        d = Decimal(r.s)
        assert r.plain == plain(r.s)
        assert r.money == d.quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)
        if d < 2 ** 31:
            assert r.qty == int(d.quantize(Decimal("1"), rounding=ROUND_HALF_EVEN))
