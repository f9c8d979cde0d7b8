"""Constants shared by the jobs that process the upstream system's raw files."""

# Raw order statuses, the valid age range, and the country calling code for phone numbers.
RAW_ORDER_STATUSES = (
    "completed",
    "pending",
    "processing",
    "shipped",
    "delivered",
    "cancelled",
)
VALID_AGE_RANGE = (0, 120)
COUNTRY_CODE = "7"

# Country codes and aliases, keyed by canonical country name.
COUNTRY_ALIASES = {
    "Belarus": ("BY", "BLR", "Беларусь", "Белоруссия"),
    "Germany": ("DE", "DEU", "Deutschland", "Германия"),
    "Kazakhstan": ("KZ", "KAZ", "Казахстан"),
    "Russia": (
        "RU",
        "RUS",
        "RF",
        "Russian Federation",
        "Россия",
        "РФ",
        "Российская Федерация",
    ),
    "Ukraine": ("UA", "UKR", "Украина", "Україна"),
    "United Kingdom": ("UK", "GB", "GBR", "Great Britain", "Великобритания"),
    "United States": ("US", "USA", "United States of America", "США"),
    # The upstream system's custom codes for the shop's markets.
    "Isle of Druvé": ("ISL",),
    "North Tessary": ("NOR",),
    "Quenland": ("QUE",),
    "Velmaria": ("VEL",),
    "Зарудия": ("ЗАР",),
    "Ольмерия": ("ОЛЬ",),
}
