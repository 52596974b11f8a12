"""Common personal names by script and gender, used both to detect names and to generate replacements."""

import unicodedata

FEMALE, MALE, UNKNOWN = "f", "m", ""

GIVEN_NAMES = {
    (
        "LATIN",
        FEMALE,
    ): """Aisha Alice Anna Barbara Camille Carmen Catherine Charlotte Claire Elena Elizabeth Emily Emma
        Fatima Hannah Isabel Jane Jennifer Jessica Julia Katrin Laura Linda Lucía Margaret Maria María Marie Mary Olivia
        Patricia Priya Sarah Sofia Sophie Susan Ursula""".split(),
    (
        "LATIN",
        MALE,
    ): """Ahmed Andrew Antonio Carlos Charles Daniel David François George Hans Jacques James Javier John
        Jonas José Joseph Juan Jürgen Kevin Klaus Luis Matthew Michael Miguel Nicolas Paul Peter Pierre Rahul Richard
        Robert Stefan Steven Thomas William Wolfgang""".split(),
    (
        "CYRILLIC",
        FEMALE,
    ): "Анна Дарья Екатерина Елена Ирина Мария Наталья Ольга Светлана Татьяна".split(),
    (
        "CYRILLIC",
        MALE,
    ): "Александр Алексей Андрей Владимир Дмитрий Иван Михаил Николай Павел Сергей".split(),
    ("GREEK", FEMALE): "Αναστασία Βασιλική Δήμητρα Ελένη Μαρία Σοφία".split(),
    ("GREEK", MALE): "Γιάννης Γιώργος Δημήτρης Κώστας Νίκος Χρήστος".split(),
}

# Frequent family names that are not also common English words.
FAMILY_NAMES = """Anderson Chen Davis Dubois Fernández Garcia García González Gupta Hernández Huang Hussain Ivanov
    Jackson Johnson Jones Khan Kim Kowalski Kumar Liu López Martínez Moreau Müller Nguyen Patel Rodríguez Rossi Santos
    Sato Schmidt Sharma Silva Singh Smith Tanaka Taylor Thompson Wang Williams Wilson Yang Zhang Zhao""".split()

# Lower-case particles that can appear inside a name.
PARTICLES = (
    "al ben bin da de del della der di dos du el ibn la le ten ter van von zu".split()
)

# Words that are often capitalised next to a name without being part of it.
STOP_WORDS = frozenset(
    """about after all also an and are as at avenue because before best but by call can company contact customer das
    dear der die el everyone for from he hello her here hi his how however if in inc is it la later le les los ltd madam
    meanwhile my no not now of on or our please regards she sir so street team thank thanks that the their then there
    these they this to today university was we what when where which while who why with yesterday you your""".split()
)

# Context cues: phrases that directly precede a person's name, and verbs that directly follow it.
NAME_LEAD_INS = [
    *(
        "Dear",
        "Hello",
        "Hi",
        "Thanks",
        "Regards",
        "regards",
        "Sincerely",
        "Name",
        "name is",
        "Attn",
        "Contact",
    ),
    *(
        "signed by",
        "Signed by",
        "written by",
        "Written by",
        "Liebe",
        "Lieber",
        "Cher",
        "Chère",
        "Estimado",
        "Estimada",
    ),
]
ACTION_VERBS = [
    "said",
    "says",
    "wrote",
    "asked",
    "replied",
    "told",
    "called",
    "was born",
    "sagte",
    "schrieb",
    "dijo",
]

# English, German, French and Spanish honorifics, mapped to the gender they imply.
TITLES = {
    **dict.fromkeys(
        ["Mrs.", "Mrs", "Ms.", "Ms", "Miss", "Frau", "Madame", "Mme", "Señora", "Sra."],
        FEMALE,
    ),
    **dict.fromkeys(["Mr.", "Mr", "Herr", "Herrn", "Monsieur", "Señor", "Sr."], MALE),
    **dict.fromkeys(["Dr.", "Prof."], UNKNOWN),
}

# Synthetic names alternate these consonants and vowels.
LETTERS_BY_SCRIPT = {
    "LATIN": ("bdfgklmnprstv", "aeio"),
    "CYRILLIC": ("бвгдзклмнрст", "аеио"),
    "GREEK": ("βγδκλμνπρτ", "αειο"),
}

# Suffixes for synthetic names, as (female, male). Also used to infer gender where family names are gendered.
NAME_SUFFIXES = {
    ("LATIN", "given_name"): (["a", "ia", "ine"], ["o", "us", "an"]),
    ("LATIN", "family_name"): (["son", "er", "ez", "ford"],) * 2,
    ("CYRILLIC", "given_name"): (["а", "ия"], ["ий", "ан"]),
    ("CYRILLIC", "family_name"): (
        ["ова", "ева", "ина", "ая"],
        ["ов", "ев", "ин", "ский"],
    ),
    ("GREEK", "given_name"): (["α", "η"], ["ος", "ης"]),
    ("GREEK", "family_name"): (["ου", "η", "α"], ["ος", "ης", "ας"]),
}


def detect_script(letter: str) -> str:
    """Return the first word of the letter's Unicode name, such as LATIN, CYRILLIC or CJK."""
    return unicodedata.name(letter, "").partition(" ")[0]


def infer_family_name_gender(name: str) -> str:
    """Infer gender from a family name's suffix, or return ``UNKNOWN`` if its script has no gendered suffixes."""
    female_suffixes, male_suffixes = NAME_SUFFIXES.get(
        (detect_script(name[0]), "family_name"), ([], [])
    )
    if female_suffixes == male_suffixes:
        return UNKNOWN
    return FEMALE if name.lower().endswith(tuple(female_suffixes)) else MALE
