"""Per-script word lists for detecting personal names and generating surrogates."""

from typing import NamedTuple

# Honorifics by implied gender; "given" means the given name may be of either gender.
TITLES = {
    "female": "Mrs Ms Miss Madam Frau Mme Mlle Madame Sra Srta Señora Doña Госпожа Κυρία",
    "male": "Mr Sir Herr Herrn Monsieur Sr Señor Господин Κύριος",
    "given": "Dr Prof Professor Mx",
}


class Script(NamedTuple):
    """A script's known given names, surrogate given names and surrogate family name components.

    Where family names are gendered, ``feminine`` is a regex matching the feminine suffix.
    """

    letters: str
    known_female: str
    known_male: str
    female: str
    male: str
    given: str
    stems: str
    middles: str
    endings: str
    feminine: str
    feminine_endings: str


SCRIPTS = (
    Script(
        letters=r"\p{IsCyrillic}",
        known_female="Анастасия Анна Екатерина Елена Ирина Мария Наталья Ольга Светлана Татьяна",
        known_male="Александр Алексей Андрей Владимир Дмитрий Иван Михаил Николай Павел Сергей",
        female="Алина Валентина Варвара Вера Галина Дарья Зоя Ксения Лидия Марина Нина Полина",
        male="Аркадий Борис Вадим Василий Глеб Григорий Денис Егор Кирилл Леонид Олег Тимур",
        given="Валя Женя Саша Слава Шура",
        stems="Бел Берез Ветр Гром Дуб Журавл Клен Лебед Озер Сокол Туман Ясен",
        middles="ан ар ен ик ин иш ун ят",
        endings="ов ин ский",
        feminine="[ая]$",
        feminine_endings="ова ина ская",
    ),
    Script(
        letters=r"\p{IsGreek}",
        known_female="Άννα Βασιλική Ελένη Κατερίνα Μαρία Σοφία",
        known_male="Γιάννης Γιώργος Δημήτρης Κώστας Νίκος Χρήστος",
        female="Αθηνά Δάφνη Ειρήνη Ζωή Θάλεια Μυρτώ Όλγα Φωτεινή",
        male="Ανδρέας Θάνος Λουκάς Μάρκος Παύλος Πέτρος Σπύρος Στέφανος",
        given="Άλεξ Νίκι Σάσα Φρίξ",
        stems="Αλεξ Βλαχ Γαλαν Δουκ Καλαμ Λαμπρ Μαυρ Ξανθ Ρουσσ Σταυρ",
        middles="αν αρ ελ ικ ιν ολ ουρ ων",
        endings="άκης ίδης όπουλος",
        feminine="[^ςσ]$",
        feminine_endings="άκη ίδου οπούλου",
    ),
    Script(
        letters=r"\p{L}",
        known_female=(
            "Alice Amanda Ana Angela Anna Barbara Camille Carmen Catherine Charlotte Claire"
            " Claudia Elena Elizabeth Emily Emma Fatima Hannah Helen Isabel Isabelle Jane Jennifer"
            " Jessica Julia Julie Karen Laura Linda Lisa Lucía Margaret Maria María Marie Mary"
            " Monika Nancy Nathalie Olivia Patricia Petra Priya Sabine Sandra Sarah Sophie Susan"
        ),
        known_male=(
            "Ahmed Andreas Andrew Anthony Antonio Bob Brian Carlos Charles Christopher Daniel"
            " David Francisco François George Hans Jacques James Javier Jean John José Joseph Juan"
            " Jürgen Kevin Klaus Luis Manuel Matthew Michael Michel Miguel Mohammed Nicolas Paul"
            " Pedro Peter Philippe Pierre Richard Robert Stefan Steven Thomas William Wolfgang"
        ),
        female=(
            "Adela Agnes Beatrice Bianca Cecilia Clara Daphne Diana Edith Eva Flora Frieda Gloria"
            " Greta Heidi Ida Irene Judith Leonie Lydia Marta Miriam Nadia Nora Paula Regina Rosa"
            " Selma Stella Teresa Vera Yvonne"
        ),
        male=(
            "Adrian Albert Arthur Bruno Conrad Cyril Dennis Edgar Emil Felix Gregor Gustav Hector"
            " Hugo Ivan Jonas Julian Lorenz Lucas Marcel Milan Norbert Oscar Otto Rafael Roland"
            " Ruben Simon Tobias Victor Vincent Walter"
        ),
        given="Alex Ariel Casey Dana Jamie Jordan Kim Morgan Noa Quinn Riley Robin Sam Sasha",
        stems=(
            "Ald Ash Bram Brent Cald Carr Dal Dun Elm Fair Fen Gar Glen Hal Hart Kel Kirk Lang Lind"
            " Mar Mel Nor Oak Pem Rad Ros Sel Stan Thorn Wal West Win"
        ),
        middles="an ar el en er ing il in is ol on or",
        endings="berg by dale field ford gate ham ley man more son stead ton well wick wood",
        feminine="(?:ova|eva|ová|ska|skaya)$",
        feminine_endings="ova ska",
    ),
)
