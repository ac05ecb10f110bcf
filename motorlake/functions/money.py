"""Price string parsing and price bands."""

from pyspark.sql import Column
from pyspark.sql.functions import expr

# Report price bands as (label, exclusive upper bound in reais).
PRICE_BANDS = (
    ("Até R$ 25 mil", 25_000),
    ("R$ 25–50 mil", 50_000),
    ("R$ 50–100 mil", 100_000),
    ("R$ 100–200 mil", 200_000),
    ("R$ 200–500 mil", 500_000),
    ("R$ 500 mil–1 mi", 1_000_000),
    ("Acima de R$ 1 mi", None),
)

# A cast alone would accept 'NaN', 'inf' and '1.0d', and trim() leaves non-breaking spaces.
_NUMBER_PATTERN = (
    r"\A\p{IsWhite_Space}*+"
    r"([+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?)"
    r"\p{IsWhite_Space}*+\z"
)
_NORMALIZED_PRICE_TEXT = (
    "replace(replace(replace(valor_formatado, 'R$', ''), '.', ''), ',', '.')"
)
_REAIS = f"try_cast(regexp_extract({_NORMALIZED_PRICE_TEXT}, r'{_NUMBER_PATTERN}') AS double)"
_CENTAVOS = f"try_cast(rint({_REAIS} * 100) AS bigint)"
# Casting 2^63 returns this value instead of null; no double represents it exactly.
_OVERFLOW_SENTINEL = 2**63 - 1

# SQL that parses ``valor_formatado`` into centavos, rounded half to even; null if unparseable.
PARSED_CENTAVOS = f"nullif({_CENTAVOS}, {_OVERFLOW_SENTINEL})"

# SQL predicate: ``valor_formatado`` matches ``valor_centavos``; never null. Nearly all values
# use the standard format, which a fast path matches without the cost of parsing.
PRICE_TEXT_MATCHES = f"""coalesce(
    valor_centavos BETWEEN 0 AND 10000000000000
        AND startswith(valor_formatado, 'R$ ')
        AND replace(valor_formatado, '.', '')
            = concat('R$ ', valor_centavos div 100, ',', lpad(valor_centavos % 100, 2, '0'))
    OR valor_centavos <> {_OVERFLOW_SENTINEL} AND {_CENTAVOS} = valor_centavos,
    false)"""


def price_band() -> dict[str, Column]:
    """Return the band number and label for ``valor_centavos``; upper bounds are exclusive."""
    when_clauses = " ".join(
        f"WHEN valor_centavos < {reais * 100} THEN {band_number}"
        for band_number, (_, reais) in enumerate(PRICE_BANDS[:-1], start=1)
    )
    band_sql = f"CASE {when_clauses} ELSE {len(PRICE_BANDS)} END"
    labels = ", ".join(f"'{label}'" for label, _ in PRICE_BANDS)
    return {
        "faixa_preco_ordem": expr(band_sql),
        "faixa_preco": expr(f"elt({band_sql}, {labels})"),
    }
