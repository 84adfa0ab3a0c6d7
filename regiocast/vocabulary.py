"""Published column names and category labels of the regional statistics."""

from regiocast.panel import Panel

YEAR = "jaar"
MUNICIPALITY_NAME = "gemeentenaam"
NAME_YEAR_KEYS = (MUNICIPALITY_NAME, YEAR)

# Key figures are keyed by the published region code; assembled tables by the stripped code.
PUBLISHED_CODE = "codering"
REGION_CODE = "codering_regio"
PUBLISHED_PANEL = Panel((PUBLISHED_CODE,), YEAR)
ASSEMBLED_PANEL = Panel((REGION_CODE,), YEAR)

NATION = "Nederland"
UNASSIGNED_POSTCODE = "Niet in te delen"
CARE_TYPE = "typemaatwerkarrangement"
HOUSEHOLD_HELP = "Hulp bij het huishouden"

# Client count and rate per 1,000 inhabitants for a single care type.
CARE_LABEL = "clientenper1000inwoners"
CARE_TARGETS = ("clienten", CARE_LABEL)

# The same two targets across all care types, as published in the key figures.
REGIONAL_LABEL = "clientenrelatief"
REGIONAL_TARGETS = ("clienten", REGIONAL_LABEL)

INHABITANTS = "aantalinwoners"

# Maps each age band to its representative age.
AGE_BANDS = {
    "k0tot15jaar": 7.5,
    "k15tot25jaar": 20.0,
    "k25tot45jaar": 35.0,
    "k45tot65jaar": 55.0,
    "k65jaarofouder": 75.0,
}
MARITAL_STATES = ("ongehuwd", "gehuwd", "gescheiden", "verweduwd")
HOUSEHOLD_TYPES = (
    "eenpersoonshuishoudens",
    "huishoudenszonderkinderen",
    "huishoudensmetkinderen",
)
BENEFITS = ("personenpersoortuitkeringbijstand", "personenpersoortuitkeringao")

COUNTS = (
    INHABITANTS,
    "mannen",
    "vrouwen",
    *AGE_BANDS,
    *MARITAL_STATES,
    "huishoudenstotaal",
    *HOUSEHOLD_TYPES,
    *BENEFITS,
    "oppervlaktetotaal",
    "oppervlakteland",
)

# Maps each total column to its component count columns.
COUNTS_BY_BASE = {
    INHABITANTS: ("mannen", "vrouwen", *AGE_BANDS, *MARITAL_STATES, *BENEFITS),
    "huishoudenstotaal": HOUSEHOLD_TYPES,
    "oppervlaktetotaal": ("oppervlakteland",),
}

RATES = (
    "gemiddeldehuishoudensgrootte",
    "bevolkingsdichtheid",
    "geboorterelatief",
    "sterfterelatief",
    "gemiddeldewoningwaarde",
    "percentageeengezinswoning",
    "percentagebewoond",
    "koopwoningen",
    "inbezitwoningcorporatie",
    "gemiddeldinkomenperinwoner",
    "huishoudensmeteenlaaginkomen",
    "nettoarbeidsparticipatie",
    "percentagezelfstandigen",
    "personenautosperhuishouden",
    "afstandtothuisartsenpraktijk",
    "afstandtotgrotesupermarkt",
    "afstandtotkinderdagverblijf",
    "afstandtotschool",
    "scholenbinnen3km",
    "omgevingsadressendichtheid",
)

# Measures that are published in some years only.
OCCASIONAL_MEASURES = (
    "opleidingsniveauhoog",
    "actieven1575jaar",
    "mediaanvermogenvanparticulierehuish",
    "bedrijfsmotorvoertuigen",
)

KEY_FIGURES = (*COUNTS, *RATES, *OCCASIONAL_MEASURES)
MEASURES = (*KEY_FIGURES, *REGIONAL_TARGETS)

POSTCODE_TEXT_COLUMNS = ("meestvoorkomendepostcode", "dekkingspercentage")
REGION_TEXT_COLUMNS = (
    "wijkenenbuurten",
    "soortregio",
    "indelingswijzigingwijkenenbuurten",
    *POSTCODE_TEXT_COLUMNS,
)

POPULATION_MEASURES = (
    "poptotalebevolking",
    "popbevolkingsdichtheid",
    "poptotaleoppervlakte",
    "poparbeidsongeschiktheidtotaal",
    "popwerkloosheid",
    "popafstandtothuisartsenpraktijk",
    "popaantalrestaurantsbinnen3km",
    "popk65tot80jaarrelatieveleeftijdsgroep",
    "popk80jaarofouderrelatieveleeftijdsgroep",
    "popeenpersoonshuishoudensrelatief",
    "popomgevingsadressendichtheid",
    "poppersonenautosrelatief",
    "poptotaalaantalparticulierehuishoudens",
    "popzeersterkstedelijk",
    "popsterkstedelijk",
    "popmatigstedelijk",
    "popweinigstedelijk",
    "popnietstedelijk",
    "popafstandtotopenbaargroen",
    "popgemeenten",
)
POPULATION_TEXT_COLUMNS = ("popcodea", "popnaama", "popcodeb", "popnaamb")
