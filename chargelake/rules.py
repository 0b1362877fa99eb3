"""Business constants. The generic operators take these as parameters."""

from datetime import date

# Default run date for reports.
REPORTING_DATE = date(2026, 7, 1)

# Source system identifier added to every bronze row.
SOURCE_SYSTEM = "CRM"

# Fallback label for a person, company or district with no name.
DEFAULT_LABEL = "NA"

# Scope filters: the accepted values per column for each entity.
ASSET_SCOPE = {
    "tipo__c": ("Posto de carregamento",),
    "productfamily": ("Mobilidade Inteligente",),
    "country__c": ("pt_PT", "es_ES"),
}
WORK_ORDER_SCOPE = {"type": ("PEDIDO_OPERACAO",)}
POST_SCOPE = {"equipment_type__c": ("Charging_Post",)}
CONSTRUCTION_SCOPE = {"country__c": ("pt_PT",)}

# Incidents are cases of this record type, created at most this many days before the run date.
INCIDENT_RECORD_TYPE = "Evento"
INCIDENT_HISTORY_DAYS = 3000

# Terminal statuses, in which a case needs no further work.
FINISHED_STATUSES = ("FECHADO", "RESOLVIDO", "CANCELADO")
CANCELLED_STATUS = "CANCELADO"

# Statuses in which an incident is assigned to its owner rather than to a work order.
OWNER_ASSIGNED_STATUSES = (
    "POR_INICIAR",
    "EM_ANALISE",
    "AGUARDA_FEEDBACK",
    "FECHADO",
    "CANCELADO",
)

# Work order types.
PREVENTIVE_WORK = "Preventiva"
CORRECTIVE_WORK = "Corretiva"

# Technical controls from asset management take precedence over all other sources.
PREFERRED_CONTROL_SOURCE = "GA"

# Regexes for public station ids: the Portuguese format, then the Spanish one.
STATION_ID_PATTERNS = (
    r"[\p{L}\p{N}_]{4}-[\p{L}\p{N}_]{3}-\p{Nd}{5}",
    r"ES\*[A-Z]{3}[\p{L}\p{N}_]\p{Nd}{5}(\*\p{Nd})?",
)

# Symptom classes and their regexes, matched against lowercased text. The first match wins.
SYMPTOM_CLASSES = {
    "cabo preso": ("cabo preso",),
    "equipamento danificado": ("danificad",),
    "fora de serviço": ("desligado", "fora de serviço", r"out\D?of\D?order"),
    "problema no carregamento": ("não inicia", "carregamento"),
    "disjuntor não rearma": ("não rearma",),
    "offline": ("offline", "sem comunica"),
}
OTHER_SYMPTOM = "outro"

# Patterns matched against lowercased column names to infer column types in the silver layer.
TIMESTAMP_NAME_PATTERNS = ("date", "^data_", "_data_", "_timestamp$")
MEASURE_NAME_PATTERNS = (
    "cost",
    "custo",
    "price",
    "valor",
    "value",
    "quantity",
    "duration",
    "days",
    "power",
    "potencia",
    "latitude",
    "longitude",
    "^number_of",
    "_number_of_",
    "^n_",
)
IDENTIFIER_NAME_PATTERNS = (
    "id",
    "name",
    "casenumber",
    "card_number",
    "serial_number",
    "phone",
    "email",
    "postal",
    "zip",
    "cpe",
    "nipc",
    "country",
    "currency",
    "contract",
    "contrato",
    "quote",
    "productcode",
)

# Maintenance lots and their normalised district names: 1-10 are Portugal, 101-119 Spain.
LOT_DISTRICTS = {
    1: ("viana do castelo", "braga"),
    2: ("vila real", "braganca", "porto"),
    3: ("aveiro", "viseu", "guarda"),
    4: ("coimbra", "castelo branco"),
    5: ("leiria",),
    6: ("santarem", "portalegre", "evora"),
    7: ("lisboa",),
    8: ("setubal",),
    9: ("beja", "faro"),
    10: (
        "ilha da madeira",
        "ilha de porto santo",
        "ilha de santa maria",
        "ilha de sao miguel",
        "ilha terceira",
        "ilha de sao jorge",
        "ilha do pico",
        "ilha do faial",
        "ilha da graciosa",
        "ilha das flores",
        "ilha do corvo",
    ),
    101: ("a coruna", "coruna", "acoruna", "lugo", "coruna, a"),
    102: ("ourense", "pontevedra"),
    103: ("asturias", "cantabria"),
    104: ("leon", "palencia", "burgos"),
    105: (
        "vizcaya",
        "guipuzcoa",
        "alava",
        "araba",
        "araba alava",
        "navarra",
        "la rioja",
        "gipuzkoa",
        "bizkaia",
        "rioja, la",
        "pais basco",
    ),
    106: ("huesca", "lleida"),
    107: ("girona", "barcelona", "tarragona"),
    108: ("zaragoza", "albacete", "soria", "segovia"),
    109: ("salamanca", "avila", "valladolid"),
    110: ("madrid", "guadalajara", "cuenca", "teruel"),
    111: ("zamora", "toledo", "ciudad real"),
    112: ("badajoz", "caceres", "cordoba", "jaen", "huelva"),
    113: ("sevilla", "granada", "almeria"),
    114: ("cadiz", "malaga"),
    115: ("castellon", "castello", "castello de la plana", "valencia"),
    116: ("alicante", "murcia", "alacant"),
    117: ("santa cruz de tenerife", "tenerife"),
    118: ("palmas, las", "las palmas", "las palmas de gran canaria"),
    119: ("illes balears", "baleares"),
}
DISTRICT_LOTS = {
    district: lot for lot, districts in LOT_DISTRICTS.items() for district in districts
}
