"""Reference data for person names in the Latin, Cyrillic and Greek scripts."""

import unicodedata
from typing import NamedTuple

FEMALE, MALE = "female", "male"


class Script(NamedTuple):
    """Letters for generating synthetic words, common given names, and gender and case suffixes."""

    consonants: str
    vowels: str
    given: dict[str, list[str]]
    given_endings: dict[str, list[str]]
    family_endings: list[str]


SCRIPTS = {
    "LATIN": Script(
        "bcdfghklmnprstvz",
        "aeiou",
        {
            FEMALE: """alice amélie anna barbara camille carmen charlotte chloé claire elizabeth
                emily emma fatima greta hannah isabel jane jennifer jessica julia katharina laura
                linda lucía maria maría marie mary monika olivia patricia priya sabine sarah sofia
                sophie susan ursula""".split(),
            MALE: """ahmed alejandro andreas antonio bob carlos charles daniel david diego françois
                george jacques james javier john jorge josé joseph juan jürgen klaus louis lukas
                matthew michael miguel nicolas pablo paul peter philippe pierre richard robert
                thomas william wolfgang""".split(),
        },
        {FEMALE: ["a", "ella", "ia", "ina"], MALE: ["an", "ert", "o", "us"]},
        [],
    ),
    "CYRILLIC": Script(
        "бвгдзклмнпрстф",
        "аеиоу",
        {
            FEMALE: "анна екатерина елена ирина мария наталья ольга светлана татьяна юлия".split(),
            MALE: "александр алексей андрей владимир дмитрий иван михаил николай сергей".split(),
        },
        {FEMALE: ["а", "ина", "ия"], MALE: ["ан", "ий", "омир"]},
        [
            suffix + case
            for suffix in ("ев", "ин", "ов")
            for case in ("", *"а е ой у ы ым".split())
        ]
        + ["ск" + case for case in "ая ие ий им ого ой ом ому ую".split()],
    ),
    "GREEK": Script(
        "βγδθκλμνπρτφχ",
        "αειο",
        {
            FEMALE: "άννα βασιλική δήμητρα ελένη κατερίνα μαρία σοφία".split(),
            MALE: "γιάννης γιώργος δημήτρης κώστας νίκος παναγιώτης χρήστος".split(),
        },
        {FEMALE: ["α", "ία", "ίνη"], MALE: ["ας", "ης", "ος"]},
        "άς ας ή ής η ης ός ος ού ου".split(),
    ),
}

GENDER_BY_NAME = {
    name: gender
    for script in SCRIPTS.values()
    for gender, names in script.given.items()
    for name in names
}

# Honorifics, mapped to the gender they imply, if any.
TITLES = {
    **dict.fromkeys(
        "frau madame miss mme mrs ms señora sra госпожа κυρία".split(), FEMALE
    ),
    **dict.fromkeys("herr monsieur mr señor sr господин κύριος".split(), MALE),
    **dict.fromkeys(
        "doctor dr governor judge mayor president prof professor senator".split()
    ),
}

# Lowercase phrases that precede the name in a self-introduction.
SELF_INTRODUCTIONS = [
    "full name:",
    "ich heiße",
    "je m'appelle",
    "je m’appelle",
    "me llamo",
    "mein name ist",
    "my name is",
    "με λένε",
    "меня зовут",
]

# Particles that may precede a family name.
PARTICLES = "al bin da de del della den der di dos du la le ten ter van von".split()

# English closed-class words, which are not names even when capitalised. Words in the first set
# also never follow a sentence-initial name, which rules out "Will you" and "Long ago".
NON_PREDICATE_WORDS = frozenset(
    """a ago an he her him his i it its me my our she the their them these they this us we you
    your""".split()
)
FUNCTION_WORDS = NON_PREDICATE_WORDS | frozenset(
    """about after all also although and are as at because before but by did does during for from
    had has have here how however if in into is later meanwhile no not now of on once or since so
    that then there therefore those to today tomorrow was were what when where which while who why
    with yes yesterday""".split()
)

# Words that mark a capitalised phrase as a location, an organisation or the title of a work.
NON_PERSON_WORDS = frozenset(
    """academy act airport association ave avenue award bank boulevard bridge center centre city
    college company corp corporation council county day department east foundation group hospital
    hotel inc institute island lake las library licence license los ltd mount museum new north press
    rd republic river road saint san school society south square st states station street united
    university valley version""".split()
)

# Context words that directly precede or follow person names, or precede non-person names.
PERSON_CUES_BEFORE = frozenset(
    """ask asked author by cc colleague contact daughter dear friend hello hi husband met name named
    regards said signed sincerely son thank thanks told wife""".split()
)
PERSON_CUES_AFTER = frozenset(
    "added aged asked born died explained replied said says told who whose writes wrote".split()
)
NON_PERSON_CUES_BEFORE = frozenset("a an at in near the".split())


def get_script_name(letter: str) -> str:
    return unicodedata.name(letter, "").partition(" ")[0]
