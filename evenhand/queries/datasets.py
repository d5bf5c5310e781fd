"""Dataset specs for the prediction tasks on the warehouse tables and the cleaned files derived from them."""

from __future__ import annotations

from dataclasses import replace

from evenhand.operators.prepare import DatasetSpec

# Random seed for all holdout splits and samples used by the jobs.
SPLIT_SEED = 4235255

RECIDIVISM = DatasetSpec(
    "recidivism",
    keys=("case_id",),
    label="two_year_recid",
    groups=("race",),
    features=("age", "priors_count", "juv_fel_count", "sex", "c_charge_degree"),
    indicators={"sex": "Male", "c_charge_degree": "M"},
    drop_groups=("race@Asian", "race@Native American"),
    classes=(0, 1),
)
RECIDIVISM_BY_RACE_AND_SEX = replace(
    RECIDIVISM, name="recidivism_by_race_and_sex", groups=("race", "sex")
)
RECIDIVISM_ALL_RACES = replace(
    RECIDIVISM,
    name="recidivism_of_all_races",
    features=("race", *RECIDIVISM.features),
    groups_as_features=True,
    drop_groups=(),
)
RECIDIVISM_ALL_CASES = replace(
    RECIDIVISM, name="recidivism_of_every_case", drop_groups=()
)
# Feature order must match the stored screening models.
RECIDIVISM_AS_STORED = replace(
    RECIDIVISM_ALL_CASES,
    name="recidivism_as_stored",
    features=("age", "sex", "priors_count", "c_charge_degree", "juv_fel_count"),
)
RECIDIVISM_WITH_CHARGES = replace(
    RECIDIVISM,
    name="recidivism_with_charges",
    features=(*RECIDIVISM.features, "c_charge_desc"),
)
APPEARANCES = DatasetSpec(
    "appearances",
    keys=("docket_id",),
    label="failed_to_appear",
    groups=("court_id",),
    classes=(0, 1),
)
APPEARANCES_WITH_COURTS = replace(
    APPEARANCES,
    name="appearances_knowing_courts",
    groups=("release_type",),
    features=(
        "age",
        "priors_count",
        "missed_hearings",
        "days_to_hearing",
        "charge_degree",
    ),
    indicators={"charge_degree": "M"},
    interactions=(("court_id",), ("court_id", "priors_count")),
)
APPEARANCES_BY_COURT_AGE_AND_RELEASE = replace(
    APPEARANCES,
    name="appearances_by_court_age_and_release",
    groups=("court_id", "age", "release_type"),
    indicators={"charge_degree": "M"},
)
LINE_PRICES = DatasetSpec(
    "line_prices",
    keys=("l_orderkey", "l_linenumber"),
    label="l_extendedprice",
    groups=("l_returnflag",),
    features=(
        "l_partkey",
        "l_suppkey",
        "l_quantity",
        "l_discount",
        "l_tax",
        "l_linestatus",
    ),
    categorical=("l_partkey", "l_suppkey"),
    detect_classes=False,
    sparse=True,
)

WEATHER = (
    "temperature",
    "humidity",
    "wind_speed",
    "visibility",
    "dew_point",
    "solar_radiation",
    "rainfall",
    "snowfall",
)
RENTALS = DatasetSpec(
    "rentals",
    keys=("rental_id",),
    label="rented_bike_count",
    groups=("seasons",),
    features=("hour_of_day", *WEATHER, "holiday", "functioning_day"),
    detect_classes=False,
)
RENTALS_WITH_FLAGS = replace(
    RENTALS,
    name="rentals_with_flags",
    indicators={"holiday": "Holiday", "functioning_day": "Yes"},
)
RENTALS_BY_SEASON_AND_HOLIDAY = replace(
    RENTALS_WITH_FLAGS,
    name="rentals_by_season_and_holiday",
    groups=("seasons", "holiday"),
)
RENTALS_BY_STATION = replace(RENTALS, name="rentals_by_station", groups=("station_id",))

SUBSCRIPTIONS = DatasetSpec(
    "subscriptions",
    keys=("call_id",),
    label="y",
    groups=("job",),
    classes=("no", "yes"),
)

DEFAULTS = DatasetSpec(
    "defaults",
    keys=("account_id",),
    label="default_next_month",
    groups=("sex",),
    categorical=("education", "marriage"),
    classes=(0, 1),
)
ACCOUNT_NUMERIC_COLUMNS = (
    "limit_bal",
    "age",
    *(
        f"{prefix}{month}"
        for prefix in ("pay_", "bill_amt", "pay_amt")
        for month in range(1, 7)
    ),
)
DEFAULTS_NUMERIC = replace(
    DEFAULTS,
    name="defaults_from_numbers",
    features=ACCOUNT_NUMERIC_COLUMNS,
    categorical=(),
)
DEFAULTS_WITH_SEX = replace(
    DEFAULTS_NUMERIC,
    name="defaults_knowing_sex",
    features=("sex", *ACCOUNT_NUMERIC_COLUMNS),
    indicators={"sex": "2"},
    groups_as_features=True,
)

COMMUNITY_INDICATORS = tuple(f"indicator_{number:02d}" for number in range(1, 21))
CRIME = DatasetSpec(
    "crime",
    keys=("row_no",),
    label="violentcrimesperpop",
    groups=("plurality_race",),
    detect_classes=False,
)

INCOME = DatasetSpec(
    "income", keys=("line_id",), label="income", groups=("race",), classes=(0, 1)
)
LOANS = DatasetSpec(
    "loans",
    keys=("line_id",),
    label="creditability",
    groups=("sex_marital_status",),
    classes=(0, 1),
)

_LINE_KEYS = ("file_id", "line_no")
WINE = DatasetSpec(
    "wine", keys=_LINE_KEYS, label="quality", groups=("color",), detect_classes=False
)
FIRES = DatasetSpec(
    "fires",
    keys=_LINE_KEYS,
    label="area",
    groups=("month",),
    features=(
        "X",
        "Y",
        "month",
        "day",
        "FFMC",
        "DMC",
        "DC",
        "ISI",
        "temp",
        "RH",
        "wind",
        "rain",
        "area",
    ),
    detect_classes=False,
)
HEART = DatasetSpec(
    "heart",
    keys=_LINE_KEYS,
    label="DEATH_EVENT",
    groups=("sex",),
    features=("age", "Ejection (%)", "Creatinine (mg/dL)", "smoker", "follow.up days"),
    classes=(0, 1),
)
_RATING_COLUMNS = (
    "Medu",
    "Fedu",
    "famrel",
    "freetime",
    "goout",
    "Dalc",
    "Walc",
    "health",
)
GRADES = DatasetSpec(
    "grades",
    keys=_LINE_KEYS,
    label="G3",
    groups=("sex",),
    features=("age", *_RATING_COLUMNS, "absences"),
    categorical=_RATING_COLUMNS,
    detect_classes=False,
)
