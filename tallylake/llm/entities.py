"""Regex patterns for detecting PII, and the name lists and alphabets used to generate surrogates."""

import string

# Common given names by script and gender. A name's surrogate is drawn from the same list.
GIVEN_NAMES = {
    ("latin", "female"): (
        "Alice Amanda Amelia Amy Angela Anna Barbara Betty Camille Carmen Carol Catherine Charlotte Christine "
        "Claire Claudia Deborah Diana Donna Dorothy Elena Elizabeth Emily Emma Fatima Hannah Helen Isabel Jane "
        "Jennifer Jessica Julia Karen Kimberly Laura Linda Lisa Lucia Margaret Maria Marie Mary Melissa Michelle "
        "Monica Nancy Nicole Olivia Patricia Priya Rebecca Sandra Sarah Sharon Sophie Stephanie Susan Ursula"
    ).split(),
    ("latin", "male"): (
        "Ahmed Alexander Andrew Anthony Antonio Benjamin Brian Carlos Charles Christopher Daniel David Diego "
        "Donald Edward Eric Francisco Gary George Hans Henry Jacob Jacques James Jason Javier Jeffrey John "
        "Jonathan Joseph Joshua Juan Kenneth Kevin Klaus Luis Matthew Michael Miguel Mohammed Nicholas Patrick "
        "Paul Peter Philippe Pierre Rahul Richard Robert Ronald Ryan Samuel Stephen Steven Thomas Timothy "
        "William Wolfgang"
    ).split(),
    (
        "cyrillic",
        "female",
    ): "Анна Екатерина Елена Ирина Мария Наталья Ольга Светлана Татьяна Юлия".split(),
    (
        "cyrillic",
        "male",
    ): "Александр Алексей Андрей Владимир Дмитрий Иван Михаил Николай Павел Сергей".split(),
    (
        "greek",
        "female",
    ): "Αικατερίνη Βασιλική Γεωργία Δήμητρα Ελένη Ιωάννα Μαρία Σοφία".split(),
    (
        "greek",
        "male",
    ): "Βασίλειος Γεώργιος Δημήτριος Ιωάννης Κωνσταντίνος Νικόλαος Παναγιώτης Χρήστος".split(),
}
# Maps each title to the gender it indicates, if any.
TITLES = {
    **dict.fromkeys(("Frau", "Madame", "Miss", "Mme", "Mrs", "Ms", "Sra"), "female"),
    **dict.fromkeys(("Herr", "Monsieur", "Mr", "Sr"), "male"),
    **dict.fromkeys(("Dr", "Prof")),
}
# Phrases that introduce a name.
NAME_INTRO_PHRASES = (
    "full name:",
    "ich heiße",
    "je m'appelle",
    "me llamo",
    "mein name ist",
    "my name is",
    "меня зовут",
)
# Names that are also common words.
COMMON_WORD_NAMES = (
    "April Art Best Bill Black Brown Cook Dawn Day Faith Frank Grace Grant Gray Green Hall Hill Hope Hunt June "
    "King Little Long Love Mark May Page Park Price Rich Rose Short Small Strong West White Will Wood Young"
).split()
# Words that open a sentence before a comma and must not be mistaken for a surname, as in "Thanks, John".
SENTENCE_OPENERS = "also dear hello hey hi however later no now oh please so sorry thanks then today well yes yesterday".split()
# Particles that may precede a surname.
SURNAME_PARTICLES = (
    "al",
    "bin",
    "da",
    "de",
    "de la",
    "del",
    "della",
    "di",
    "du",
    "van",
    "van den",
    "van der",
    "von",
)

# Consonants and vowels of each script, keyed by the regex that detects the script.
ALPHABETS = {
    r"\p{IsCyrillic}": ("бвгдзклмнпрстф", "аеиоу"),
    r"\p{IsGreek}": ("βγδζκλμνπρτφ", "αειου"),
    r"\p{IsArabic}": ("بتجدرسفقكلمن", "اوي"),
    r"\p{IsHebrew}": ("בגדזלמנסקרשת", "אוי"),
    r"\p{IsHan}": ("王李张刘陈杨黄赵吴周", "明华文平安"),
    r"\p{L}": ("bcdfghklmnprstvz", "aeiou"),
}
# Surname suffixes that indicate gender and are therefore preserved in surrogates.
GENDERED_SUFFIX = (
    "(?:ова|ева|ина|ская|ов|ев|ин|ский|ου|ος|ης|ας|ova|ov|ska|ski|dottir|sson)$"
)

HEX_DIGITS = string.digits + "abcdef"

WORD_END = r"(?![\p{L}\p{N}])"
_OCTET = r"(?:25[0-5]|2[0-4]\d|[01]?\d?\d)"
_HEXTET = "[0-9A-Fa-f]{1,4}"
_EMAIL_LOCAL_CHAR = r"[\p{L}\p{N}._%+-]"
_DOMAIN_LABEL = r"[\p{L}\p{N}-]{1,63}+"

# Tried in this order at the start of every word.
PATTERNS = {
    # To keep matching linear, an unbounded local part is tried only where an address cannot have started earlier.
    "email": (
        rf"(?=[\p{{L}}\p{{N}}])(?:(?<![._%+-]){_EMAIL_LOCAL_CHAR}++|(?<=[._%+-]){_EMAIL_LOCAL_CHAR}{{1,128}}+)"
        rf"@(?:{_DOMAIN_LABEL}\.){{1,8}}\p{{L}}{{2,24}}"
    ),
    "ipv4": rf"(?<!\d\.){_OCTET}(?:\.{_OCTET}){{3}}(?!\.?\d)",
    "ipv6": rf"(?:(?:{_HEXTET}:){{7}}{_HEXTET}|(?:{_HEXTET}:){{2,6}}(?::{_HEXTET}){{1,5}}){WORD_END}",
    # Unformatted numbers that aren't 16 digits long must start with an issuer digit, which excludes timestamps and ISBNs.
    "card": rf"(?<!\d\.)(?:\d{{16}}|[3-6]\d{{12,18}}|\d{{4}}(?:[ -]\d{{4}}){{3}}|\d{{4}}[ -]\d{{6}}[ -]\d{{5}}){WORD_END}",
    "national_id": rf"\d{{3}}-\d\d-\d{{4}}{WORD_END}",
    "phone": (
        rf"(?:(?:\+\d{{1,3}}[ .-]?)?(?:\(\d{{3}}\) ?|\d{{3}}[ .-])\d{{3}}[ .-]\d{{4}}"
        rf"|0[1-9]\d{{1,3}}[ -]\d{{3,4}}[ -]?\d{{3,4}}|0[1-9](?:[ .]\d\d){{4}}"
        rf"|\+\d(?:[ .-]?\(?\d\)?){{7,14}}){WORD_END}"
    ),
    "iban": rf"[A-Z]{{2}}\d\d(?: ?[A-Z0-9]{{4}}){{3,7}}(?: ?\d{{1,3}})?{WORD_END}",
    "secret": rf"(?:AKIA[A-Z0-9]{{16}}|(?:ghp_|sk-|sk_live_|xoxb-)[\w-]{{16,}}+){WORD_END}",
}
# Other secrets are detected by the preceding text. A password can be any value; a key must be long or contain a digit.
_ASSIGNMENT_OPERATOR = r"""["']?\s{0,3}[:=]\s{0,3}["']?"""
_PASSWORD = rf"""(?<=(?i:pass(?:word|wort|phrase|wd)|pwd){_ASSIGNMENT_OPERATOR})(?=[^\s"']*?[\p{{L}}\p{{N}}])[^\s"']*[^\s"'.,;>)]"""
_SECRET_VALUE = r"(?=[\w/+-]{16}|[A-Za-z_/+-]*+\d)[\w/+-]{6,}+"
_ASSIGNED_SECRET = rf"""(?<=[:=]\s{{0,3}}["']?)(?:{_PASSWORD}|(?<=(?i:token|secret|key){_ASSIGNMENT_OPERATOR}){_SECRET_VALUE})"""
_BEARER_TOKEN = rf"(?<=[Bb]earer ){_SECRET_VALUE}(?:\.[\w/+-]++)*+"

WORD_START = r"(?<![\p{L}\p{N}])"
# Except for email addresses and assigned secrets, every identifier has a digit or punctuation in its first five characters.
_NON_EMAIL_PATTERNS = "|".join(
    pattern for kind, pattern in PATTERNS.items() if kind != "email"
)
IDENTIFIER_PATTERN = rf"{PATTERNS['email']}|{_ASSIGNED_SECRET}|{_BEARER_TOKEN}|(?=[a-zA-Z]{{0,4}}+[\d+(:_-]|AKIA)(?:{_NON_EMAIL_PATTERNS})"
