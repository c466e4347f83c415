"""Handwritten test sentences for the tagger, with PII enclosed in «». All data is fictional."""

import re

PII_SENTENCES = (
    "Contact «Alan Whitfield» if the parcel is late.",
    "Call me on «020 7946 0321» after six.",
    "Dear Mr. «Okafor», thank you for your letter.",
    "The report was signed by Dr. «Helen Marsh» last week.",
    "My name is «Priya Raman» and I need a refund.",
    "«Tomas Lindqvist» missed the bus again.",
    "Kind regards, «Maria Keller»",
    "Sehr geehrte Frau «Brandt», wir danken Ihnen.",
    "You can reach the office at «(555) 010-4477» all day.",
    "Her mobile is «07700 900123», but she rarely answers.",
    "Tel: «030 23125000»",
    "Ring «555-010-8821» and ask for the manager.",
    "We moved to «48 Juniper Road» in the spring.",
    "Send it to «7 Old Mill Lane», second floor.",
    "Elle habite au «12 rue Lafayette» depuis mai.",
    "Er wohnt in der «Gartenstraße 14» bei seiner Tante.",
    "He was born on «14/03/1988» in a small town.",
    "Date of birth: «1975-11-02»",
    "She was born «3 May 1990» and grew up abroad.",
    "The form lists SSN «000-12-3456» for the applicant.",
    "His passport number is «X1234567», issued last year.",
    "Please pay into «DE00 1234 5678 9012 3456 78» by Friday.",
    "Account: «00123456789»",
    "Write to «lena [at] example [dot] org» for a copy.",
    "My address is «sam at example dot com» these days.",
    "Password: «tr0ub4dor3xQ»",
    "export API_KEY=«9fA3kLm0Qz7Xc2Vb8Nn4Jh6Tt1Yy5Ww0»",
    "The password is «Winter2019x», change it soon.",
    "Charge my Visa «4000123412341235» for the rest.",
    "The host answered from «2001:db8:85a3:1f00:0:8a2e:370:7334» at noon.",
)
NON_PII_SENTENCES = (
    "The rack takes a 24 Hard Drive tray.",
    "Order 4815162342 has been shipped.",
    "Version 10.2.14 was released on 2023-04-18.",
    "The key to success is patience.",
    "Turn to page 412 and read the second paragraph.",
    "The committee meets at 10:30 in Room 204.",
    "New York and Los Angeles grew fastest.",
    "The population rose from 120 000 to 135 500.",
    "Commit 3f2a9c1d7e5b8a6042f1c9d3e7b5a8604f2c1d9e fixes the build.",
    "Please call back later.",
    "It costs $1,299.00 including tax.",
    "ISBN 9780000000002 is out of print.",
    "The file name is Annual Report and it is locked.",
    "Shares on Wall Street fell by 3 percent.",
    "They played a 4 Wheel Drive advert twice.",
    "The war lasted from 1914-1918.",
    "Don't Miss Our Summer Sale!",
    "The scores were 12 45 33 27 19 in that order.",
    "Press any key to continue.",
    "An idea was born in 1969.",
)


def marked_span(sentence: str) -> tuple[str, int, int]:
    """Return the sentence without markers, and the start and end offsets of its PII span."""
    return re.sub("[«»]", "", sentence), sentence.index("«"), sentence.index("»") - 1
