"""Lowercase word lists for the gazetteer labelers."""

# Common given names in English, Spanish, Portuguese, French and German.
GIVEN_NAMES = """
    alejandro alice amanda ana andrea andreas andrew anna anne antonio barbara bob camille carlos
    carmen catherine charles christian christopher claire daniel david elena elizabeth emily emma
    fernando francisco françois george hans helen isabel jacques james jane javier jean jennifer
    jessica joão john jorge josé joseph juan julia jürgen karen klaus laura linda lisa lucas lucía
    luis manuel margaret maria maría marie mark martin mary matthew michael michel miguel monika
    nancy nathalie nicolas olivia pablo patricia paul paulo pedro peter philippe pierre richard
    robert sabine sandra sarah sophie stefan steven susan thomas ursula william wolfgang
""".split()

# Common family names in the same languages.
FAMILY_NAMES = """
    almeida anderson becker bernard brown clark costa davis díaz dubois dupont durand fernández
    ferreira fischer garcia garcía gómez gonzález harris hernández hoffmann jackson johnson jones
    laurent lee lefebvre leroy lewis lopez lópez martin martinez martínez meyer miller moore moreau
    müller oliveira pereira pérez petit robinson rodrigues rodriguez rodríguez sánchez santos
    schmidt schneider schulz silva smith souza taylor thompson wagner walker weber white williams
    wilson
""".split()

# Words that start sentences, or mark a capitalised pair as a place, organisation or title.
NAME_STOPWORDS = """
    a an and are as at be by for from in is it of on that the this to was with
    das dem den der die ein eine im mit und von zu
    au dans de des du en est et la le les pour que un une
    al con del el las los para por se una
    airport avenue bank city college company county east group inc lake license ltd new north
    public river road saint san school south state states street united university west
""".split()

# Common top-level domains in email addresses.
TOP_LEVEL_DOMAINS = (
    "at au be br ca ch com de edu es eu fr gov io it mx net nl org pt uk us".split()
)

# Role-based mailboxes, which do not identify a person.
ROLE_MAILBOXES = (
    "abuse admin contact help info no-reply noreply postmaster sales support".split()
)

# Issuer (IIN) prefixes of the major card networks.
CARD_PREFIXES = "22 23 24 25 26 27 34 35 37 4 51 52 53 54 55 6011 62 64 65".split()

# International dialling codes of populous countries.
DIALLING_CODES = (
    "1 7 20 27 31 32 33 34 39 41 43 44 48 49 52 54 55 57 61 62 81 86 91 351".split()
)

# The most common IBAN country codes.
IBAN_COUNTRIES = "at be br ch de dk es fi fr gb ie it lu nl no pl pt se".split()

# IP prefixes that do not identify a person: unspecified, private, loopback, link-local, netmasks.
RESERVED_NETWORKS = "0. 10. 127. 169.254. 172.16. 192.168. 255.".split()

# Street types.
STREET_WORDS = (
    "avenida avenue boulevard calle drive lane road rua rue straße street weg".split()
)
