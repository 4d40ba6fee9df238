"""DuckDB SQL fragments for the reference SQL kept beside each report.

The reference SQL restates each report's rules over the raw extracts in another
engine, so the tests can compare the two. These fragments spell the shared parsing
rules once.
"""

from __future__ import annotations


def date_sql(col: str) -> str:
    """Strict ``MM/dd/yyyy hh:mm:ss a`` text to DATE, else NULL."""
    return (
        f"(CASE WHEN regexp_full_match({col}, '[0-9]{{2}}/[0-9]{{2}}/[0-9]{{4}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}} [AaPp][Mm]') "
        f"THEN CAST(try_strptime({col}, '%m/%d/%Y %I:%M:%S %p') AS DATE) END)"
    )


def hhmm_sql(col: str) -> str:
    """Trimmed digits with an optional fraction to INTEGER, else NULL."""
    t = f"trim({col}, ' ')"
    return (
        f"(CASE WHEN regexp_full_match({t}, '[0-9]+([.][0-9]+)?') "
        f"THEN TRY_CAST(regexp_extract({t}, '^([0-9]+)', 1) AS INTEGER) END)"
    )


def day_part_sql(t: str) -> str:
    return (
        f"(CASE WHEN {t} >= 500 AND {t} < 1200 THEN 'Morning' "
        f"WHEN {t} >= 1200 AND {t} < 1700 THEN 'Afternoon' "
        f"WHEN {t} >= 1700 AND {t} < 2100 THEN 'Evening' ELSE 'Night' END)"
    )


def descent_sql(c: str) -> str:
    return (
        f"(CASE WHEN {c} = 'W' THEN 'White' WHEN {c} = 'B' THEN 'Black' "
        f"WHEN {c} IN ('H', 'L', 'M') THEN 'Hispanic/Latin/Mexican' ELSE 'Unknown' END)"
    )


def currency_sql(c: str) -> str:
    d = f"replace(replace({c}, '$', ''), ',', '')"
    return f"(CASE WHEN regexp_full_match({d}, '[0-9]+') THEN TRY_CAST({d} AS INTEGER) END)"


def zip5_sql(c: str) -> str:
    h = f"substr({c}, 1, 5)"
    return f"(CASE WHEN regexp_full_match({h}, '[0-9]+') THEN TRY_CAST({h} AS INTEGER) END)"


def year_sql(d: str) -> str:
    return f"CAST(year({d}) AS INTEGER)"


def month_sql(d: str) -> str:
    return f"CAST(month({d}) AS INTEGER)"


def geodesic_ctes(source: str, lat1: str, lon1: str, lat2: str, lon2: str, prefix: str = "g", iterations: int = 12) -> str:
    """Chained DuckDB CTEs adding ``metres``: the WGS-84 geodesic (Vincenty) rounded half up.

    ``source`` names an earlier CTE. The last CTE is ``<prefix>_out`` with every
    column of ``source`` plus ``metres``. Each step is materialised so the engine does
    not inline a dozen nested iterations into one expression.
    """
    f = "(1/298.257223563)"
    a = "6378137.0"
    b = f"({a} * (1 - {f}))"
    ctes = [
        f"{prefix}0 AS MATERIALIZED (SELECT *, radians({lon2} - {lon1}) AS {prefix}_l, "
        f"atan((1 - {f}) * tan(radians({lat1}))) AS {prefix}_u1, atan((1 - {f}) * tan(radians({lat2}))) AS {prefix}_u2, "
        f"radians({lon2} - {lon1}) AS {prefix}_lam0 FROM {source})"
    ]

    def step(i: int) -> str:
        lam = f"{prefix}_lam{i - 1}"
        u1, u2, big_l = f"{prefix}_u1", f"{prefix}_u2", f"{prefix}_l"
        return (
            f"{prefix}{i} AS MATERIALIZED (SELECT *, "
            f"sqrt((cos({u2}) * sin({lam})) ** 2 + (cos({u1}) * sin({u2}) - sin({u1}) * cos({u2}) * cos({lam})) ** 2) AS {prefix}_ss{i}, "
            f"sin({u1}) * sin({u2}) + cos({u1}) * cos({u2}) * cos({lam}) AS {prefix}_cs{i}, "
            f"atan2({prefix}_ss{i}, {prefix}_cs{i}) AS {prefix}_sg{i}, "
            f"CASE WHEN {prefix}_ss{i} = 0 THEN 0.0 ELSE cos({u1}) * cos({u2}) * sin({lam}) / {prefix}_ss{i} END AS {prefix}_sa{i}, "
            f"1 - {prefix}_sa{i} ** 2 AS {prefix}_ca{i}, "
            f"CASE WHEN {prefix}_ca{i} = 0 THEN 0.0 ELSE {prefix}_cs{i} - 2 * sin({u1}) * sin({u2}) / {prefix}_ca{i} END AS {prefix}_cm{i}, "
            f"{f} / 16 * {prefix}_ca{i} * (4 + {f} * (4 - 3 * {prefix}_ca{i})) AS {prefix}_c{i}, "
            f"{big_l} + (1 - {prefix}_c{i}) * {f} * {prefix}_sa{i} * ({prefix}_sg{i} + {prefix}_c{i} * {prefix}_ss{i} * "
            f"({prefix}_cm{i} + {prefix}_c{i} * {prefix}_cs{i} * (-1 + 2 * {prefix}_cm{i} ** 2))) AS {prefix}_lam{i} "
            f"FROM {prefix}{i - 1})"
        )

    for i in range(1, iterations + 2):
        ctes.append(step(i))
    k = iterations + 1
    ss, cs, sg, ca, cm = (f"{prefix}_{n}{k}" for n in ("ss", "cs", "sg", "ca", "cm"))
    usq = f"({ca} * ({a} ** 2 - {b} ** 2) / {b} ** 2)"
    big_a = f"(1 + {usq} / 16384 * (4096 + {usq} * (-768 + {usq} * (320 - 175 * {usq}))))"
    big_b = f"({usq} / 1024 * (256 + {usq} * (-128 + {usq} * (74 - 47 * {usq}))))"
    dsg = (
        f"({big_b} * {ss} * ({cm} + {big_b} / 4 * ({cs} * (-1 + 2 * {cm} ** 2) - "
        f"{big_b} / 6 * {cm} * (-3 + 4 * {ss} ** 2) * (-3 + 4 * {cm} ** 2))))"
    )
    ctes.append(
        f"{prefix}_out AS MATERIALIZED (SELECT COLUMNS(lambda x: NOT regexp_full_match(x, '{prefix}_(l|u1|u2|lam|ss|cs|sg|sa|ca|cm|c)[0-9]*')), "
        f"CAST(floor({b} * {big_a} * ({sg} - {dsg}) + 0.5) AS BIGINT) AS metres FROM {prefix}{k})"
    )
    return ",\n".join(ctes)


def mean_km_sql(metres: str) -> str:
    """Mean of non-NULL whole metres in km, rounded half up to the metre, NULL if none."""
    n = f"COUNT({metres})"
    return f"(CASE WHEN {n} > 0 THEN CAST((2 * SUM({metres}) + {n}) // (2 * {n}) AS DOUBLE) / 1000.0 END)"
