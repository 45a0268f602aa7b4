"""Constants of the crawled site and of the programme record.

These are parameters with defaults: every operator that uses one takes it as an argument.
"""

from __future__ import annotations

BASE_URL = "https://guide.example"
ROOT_URL = BASE_URL + "/"
HOME_URL = BASE_URL + "/index.php"
DETAIL_PATH = "/ar/dynamique/filiere.php?id="
DEFAULT_RUN_TS = "2025-01-01T00:00:00"

# Search endpoints tried after the home page's form action, in priority order (1-4).
SEARCH_PATHS = ["/ar/dynamique/index_ar.php", "/dynamique/index_ar.php", "/ar/index_ar.php", "/index_ar.php"]
SEARCH_QUERY = "?nbac={bac}&univ=&inst=&spec="

# Bac tracks probed when the search form yields too few links: value, name, id prefix.
PROBE_BACS = [
    ("1", "آداب", "1"),
    ("2", "رياضيات", "2"),
    ("3", "علوم تجريبية", "3"),
    ("4", "إقتصاد وتصرف", "4"),
    ("5", "العلوم التقنية", "5"),
    ("6", "علوم الإعلامية", "6"),
    ("7", "Other1", "7"),
    ("8", "Other2", "8"),
    ("9", "Other3", "9"),
]


# Label rules of the detail table, in match order: field, text the label contains.
LABEL_RULES = [
    ("university", "الجامعة"),
    ("governorate", "الولاية"),
    ("institution_cell", "المؤسسة"),
    ("training_field", "مجال التكوين"),
    ("specialization", "الشعبة / الإجازة"),
    ("specializations", "التخصصات"),
    ("measure", "المقياس"),
    ("capacity_2025", "طاقة الإستعاب"),
    ("requires_test", "شعبة تتطلب إختبار"),
    ("geographic_distribution", "التنفيل الجغرافي"),
    ("conditions", "الشروط"),
    ("study_duration", "مدة الدراسة"),
    ("last_oriented_score_2024", "مجموع آخر موجه 2024"),
]
DETAIL_FIELDS = [f for f, _ in LABEL_RULES]

# Markers inside the institution cell: address and phone.
ADDRESS_MARK = "العنوان :"
PHONE_MARK = "الهاتف :"
PHONE_WORD = "الهاتف"
# Option text of placeholder choices ("choose ...").
PLACEHOLDER_MARK = "إختر"

# The programme record, in column order. Every field is a string except the history.
RECORD_STRING_FIELDS = [
    "ramz_code", "ramz_url", "bac_type", "university", "governorate", "institution", "address",
    "phone", "specialization", "training_field", "specializations", "measure", "capacity_2025",
    "requires_test", "geographic_distribution", "conditions", "study_duration",
    "last_oriented_score_2024",
]
RECORD_FIELDS = RECORD_STRING_FIELDS + ["score_history", "extraction_timestamp"]
RECORD_COLUMNS = ["bac_value"] + RECORD_FIELDS

LINK_FIELDS = ["ramz_code", "ramz_id", "url", "bac_value", "bac_text"]
LINK_SCHEMA = "ramz_code string, ramz_id string, url string, bac_value string, bac_text string"

CATALOGUE_FIELDS = [
    "ramz_code", "ramz_id", "ramz_link", "university_id", "university_name", "bac_type_id",
    "bac_type_name", "field_of_study", "historical_scores", "seven_percent", "table_criteria",
    "table_institution", "table_location", "table_specialization",
]
