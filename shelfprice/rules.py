"""Business rule constants for the price feed. Configurable values serve as defaults for job parameters."""

# Chains whose stores and prices are loaded.
ALLOWED_CHAINS = (9, 10, 12, 15)

# Daily archive layout: the dated folder, each chain's nested ZIP and the two files it contains.
SNAPSHOT_FOLDER_PATTERN = r"[0-9]{4}-[0-9]{2}-[0-9]{2}"
CHAIN_ZIP_PATTERN = r"comercio-[a-z]+-([0-9]+)"
STORES_FILE = "comercio.csv"
PRODUCTS_FILE = "productos.csv"

# Reject reasons for product records, in rule evaluation order.
REJECT_REASONS = (
    "sin_id_producto",
    "otros",
    "id_comercio_no_permitido",
    "sin_id_bandera",
    "sin_precio",
    "sin_descripcion",
)

# The feed fetched on each local weekday, Monday first. Every day except Tuesday uses the previous day's feed.
FEED_TIME_ZONE = "America/Argentina/Buenos_Aires"
WEEKDAY_FEEDS = (
    "domingo",
    "martes",
    "martes",
    "miercoles",
    "jueves",
    "viernes",
    "sabado",
)

# Hour and minute (UTC) from which a day's snapshot is served.
REFRESH_TIME = (13, 10)

# Prefixes for banner names too generic to display alone: chain -> (prefix, banner names).
NAME_PREFIXES = {10: ("Carrefour ", ("Express", "Market"))}

# Lookup and search response values.
STATUS_FOUND = 200
STATUS_NOT_FOUND = 404
NOT_FOUND_MESSAGE = "Producto no encontrado"
DEFAULT_SEARCH_LIMIT = 20
