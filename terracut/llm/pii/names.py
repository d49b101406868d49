"""Reference data for detecting and replacing personal names."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

# Lists of interchangeable given names. Each list must contain at least two names.
NameLists = Mapping[str, Sequence[str]]

# Common given names, by script and gender.
GIVEN_NAMES: NameLists = {
    "Latin, female": """
        Alice Amanda Anna Barbara Camille Carmen Catherine Claire Elena Elizabeth Emily Emma Fatima Hannah Helen
        Isabel Jane Jennifer Jessica Julia Karen Laura Linda Lisa Lucía Maria Marie Mary Monika Nancy Olivia
        Patricia Priya Sarah Sophie Susan""".split(),
    "Latin, male": """
        Ahmed Andreas Andrew Antonio Bob Carlos Charles Daniel David Diego François George Hans Henry Jacques
        James John José Joseph Juan Klaus Luis Matthew Michael Miguel Mohammed Paul Peter Pierre Rahul Richard
        Robert Stefan Steven Thomas William""".split(),
    "Cyrillic, female": "Анна Екатерина Елена Ирина Мария Наталья Ольга Светлана Татьяна Юлия".split(),
    "Cyrillic, male": "Александр Алексей Андрей Владимир Дмитрий Иван Михаил Николай Павел Сергей".split(),
    "Greek, female": "Βασιλική Γεωργία Ελένη Κατερίνα Μαρία Σοφία".split(),
    "Greek, male": "Γιάννης Γιώργος Δημήτρης Κώστας Νίκος Χρήστος".split(),
}

# Honorifics that precede a name.
TITLES = (
    "Dr",
    "Frau",
    "Herr",
    "Madame",
    "Mme",
    "Monsieur",
    "Mr",
    "Mrs",
    "Ms",
    "Prof",
    "Señor",
    "Señora",
)

# Particles that precede a surname.
PARTICLES = (
    "al",
    "bin",
    "da",
    "de",
    "del",
    "den",
    "der",
    "di",
    "dos",
    "du",
    "la",
    "le",
    "van",
    "von",
)

# Surname suffixes that indicate gender.
SURNAME_SUFFIXES = "dóttir ova ov ska ski ская ский ева ев ина ин ова ов ου ος".split()
