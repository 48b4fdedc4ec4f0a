"""Per-script reference data for detecting personal names and generating synthetic ones."""

from dataclasses import dataclass


@dataclass(frozen=True)
class Script:
    """Name data for one Unicode script, stored as space-separated lists or strings of letters."""

    name: str
    consonants: str
    vowels: str
    female_names: str
    male_names: str
    female_endings: str
    male_endings: str
    family_endings: str
    # For gendered family names: a regex matching female forms, and suffixes for generating them.
    female_family_pattern: str = "(?!)"
    female_family_endings: str = "-"


# Common given names that aren't also ordinary words, plus typical suffixes.
SCRIPTS = (
    Script(
        "Latin",
        consonants="bcdfghklmnprstvz",
        vowels="aeiou",
        female_names="""Aisha Alice Amanda Ana Angela Anna Barbara Brigitte Carmen Catherine
            Charlotte Chloé Claire Claudia Cristina Elena Elizabeth Emily Emma Fatima Françoise
            Hannah Helen Isabel Isabelle Jane Jennifer Jessica Julia Karen Katharina Laura Linda
            Lisa Lucía Margaret Maria María Marie Marta Mary Monika Nathalie Olivia Patricia Petra
            Priya Sabine Sarah Sofia Sophie Susan Ursula""",
        male_names="""Ahmed Alejandro Alexander Andreas Andrew Anthony Antonio Bob Carlos Charles
            Christopher Daniel David Diego Francisco François George Hans Jacques James Javier John
            José Joseph Juan Jürgen Kevin Klaus Luis Lukas Manuel Matthew Michael Michel Miguel
            Mohammed Nicolas Omar Pablo Paul Pedro Peter Philippe Pierre Rahul Richard Robert Stefan
            Steven Thomas William Wolfgang""",
        female_endings="lia na ra ssa",
        male_endings="ld nus rio rt",
        family_endings="ley man ner rez son ton",
    ),
    Script(
        "Cyrillic",
        consonants="бвгдзклмнпрст",
        vowels="аеиоу",
        female_names="Анастасия Анна Екатерина Елена Ирина Мария Наталья Ольга Светлана Татьяна",
        male_names="Александр Алексей Андрей Владимир Дмитрий Иван Михаил Николай Павел Сергей",
        female_endings="лия на ра",
        male_endings="мир рий слав",
        family_endings="ков лев нин",
        female_family_pattern="(?:[вн]а|ая)$",
        female_family_endings="кова лева нина",
    ),
    Script(
        "Greek",
        consonants="βγδκλμνπρστφ",
        vowels="αειο",
        female_names="Αικατερίνη Βασιλική Γεωργία Δήμητρα Ελένη Μαρία Σοφία",
        male_names="Γεώργιος Γιάννης Γιώργος Δημήτρης Ιωάννης Κώστας Νίκος",
        female_endings="λίνα νή ρία",
        male_endings="λής νός ρίων",
        family_endings="κάκης λίδης νόπουλος",
        female_family_pattern="(?:ο[υύ]|[ηήαά])$",
        female_family_endings="κάκη λίδου νοπούλου",
    ),
)

# Honorifics, which signal that a name follows and often indicate gender.
FEMALE_TITLES = "Doña Frau Madame Miss Mlle Mme Mrs Ms Señora Sra Srta госпожа κυρία"
MALE_TITLES = "Herr Herrn Monsieur Mr Señor Sir Sr господин κύριος"
NEUTRAL_TITLES = "Dr Mx Prof"
