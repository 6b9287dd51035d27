"""Column-level helpers shared by the operators (all JVM-side built-ins except ``py_round``)."""

from marketlake.functions.columns import (
    as_of_literal,
    clean_ticker,
    half_up_quotient,
    nan_to_null,
    parse_iso_instant,
    price_units,
    py_round,
    ticker_list,
    units_to_price,
)
