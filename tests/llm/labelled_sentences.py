"""Handwritten evaluation sentences, separate from the training examples. All values are synthetic test data.

PII spans are delimited by guillemets and use formats that the strict patterns do not match.
"""

PII_SENTENCES = {
    "email": [
        "Questions about the thesis go to «m.keller at physik.uni-beispiel.de».",
        "If the link breaks, email «ravi at tinkerlab.io» and say which page it was.",
        "Maintainer: «lucia [at] openfjord [dot] no»",
        "Drop a line («tomasz(at)wisla-rowing.pl») if you want to join.",
        "I am «hwang at riverbend dot edu» these days.",
        "You can reach me at «pbrandt at kestrel.net» until June.",
        "Tickets from «joanne77 at yahoo.com», first come, first served.",
        "Send your CV to «hiring at bluepine.co.uk» by Friday.",
        "Press: «k.osei @ lanternpress.org»",
        "His new address is «walter at fernhill.org».",
        "Schreiben Sie an «vorstand (at) ruderclub (dot) de».",
        "Corrections are welcome, «sam_t at quietmail dot com».",
    ],
    "ip": [
        "The beacon called home to «203[.]0[.]113[.]77» every hour.",
        "Blocked «198.51.100[.]23» after five attempts.",
        "Accepted publickey for admin from «2001:db8:85a3:0:0:8a2e:370:7334» port 22",
        "My router was given «2001:db8::ff00:42:8329» this morning.",
        "Edited by «2001:db8:3c4d:15::1a2f» (talk)",
        "Indicator: «192[.]0[.]2[.]146», seen twice.",
        "The visitor's IP was «2001:db8:a0b:12f0::1».",
        "Traffic from «45[.]33[.]2[.]9» stopped overnight.",
        "inet6 «fe80::1ff:fe23:4567:890a» scope link",
        "Whois for «2001:0db8:0000:0042:0000:8a2e:0370:7334» shows a home line.",
    ],
    "card": [
        "Her Amex is «3782 822463 10005», expiring in May.",
        "Charge the card «4012 8888 8888 1882» as before.",
        "Credit card: «5105-1051-0510-5101»",
        "He read out his debit card, «6011000990139425», over the phone.",
        "Use «3714 496353 98431» for the hotel.",
        "Card on file «378734493671000» was declined.",
        "Numéro de carte : «4970 1012 3456 7891»",
        "Old Visa «4222222222222» no longer works.",
        "Diners card «3056 930902 5904» belongs to the director.",
        "The order was paid with card «5555 5555 5555 4445».",
    ],
    "phone": [
        "The front desk is on «(212) 555-0147» all night.",
        "Text Maria, «646-555-0199», when you land.",
        "Ring the surgery on «020 7946 0958» to book.",
        "Appelez le «01 99 00 42 17» avant midi.",
        "Telefon: «030 23125678»",
        "My cell is «4155550123» if the door is locked.",
        "For bookings call «1-800-555-0175».",
        "Dan Reyes | «303.555.0168» | Denver",
        "Her mobile, «07700 900461», goes to voicemail.",
        "Office: «(02) 5550 4321»",
        "Just dial «555-0112» from any room.",
        "Mi móvil es «612 345 678», gracias.",
    ],
    "ssn": [
        "Employee SSN: «219-09-9999»",
        "The form lists «078-05-1120» under his name.",
        "Her social security number is «457 55 5462».",
        "Applicant, born in Ohio, «287-65-4321», single.",
        "SSN «123456789» was typed into the wrong box.",
        "Taxpayer number «536-22-8745» appears twice.",
        "Doe, Jane, «602-14-7788», retired",
        "He gave «149-38-2276» to the caller by mistake.",
        "Social Security: «331-70-4518».",
        "Dependent's SSN is «414 62 9037».",
    ],
    "iban": [
        "Please pay the rent into «DE89 3704 0044 0532 0130 00» by the third.",
        "IBAN: «GB82 WEST 1234 5698 7654 32»",
        "Donations to «NL91ABNA0417164300» are welcome.",
        "Virement sur le compte «FR14 2004 1010 0505 0001 3M02 606».",
        "Mi cuenta es «ES91 2100 0418 4502 0005 1332».",
        "The refund went to «BE68 5390 0754 7034» yesterday.",
        "Bankverbindung: «AT61 1904 3002 3457 3201», Graz",
        "Wire it to «CH93 0076 2011 6238 5295 7» instead.",
        "Salary account «IT60X0542811101000000123456» was closed.",
        "Transfer the deposit to «DE89 3704 0044 0532 0130 01», she wrote.",
    ],
}
NON_PII_SENTENCES = [
    "Full results are posted at results.example.org each Monday.",
    "Visit us at bakery.com for opening hours.",
    "Contact us at support.example.com or in the shop.",
    "He is a professor at mit.edu according to the page.",
    "I bought it at ebay.com last year.",
    "Read more at nytimes.com/science.",
    "The talk starts at 10.30 in the main hall.",
    "Have a look at setup.py before you build.",
    "She was an intern at booking.com in Amsterdam.",
    "Slides at speakerdeck.com, video to follow.",
    "The stack trace points at java.util.HashMap again.",
    "Sign up at example dot com, the radio host said.",
    "Tickets at www.festival.example go fast.",
    "You need to register at portal.example.net first.",
    "We met the team at mozilla.org about it.",
    "The war lasted from 1939-1945.",
    "Logged at 2023-11-05 14:22:07 by the night shift.",
    "Order 114-3941689-8772232 has shipped.",
    "ISBN 978-0-306-40615-7, second edition.",
    "The city had 8 336 817 people at the census.",
    "Tracking number 9400 1000 0000 0000 is in transit.",
    "Planck's constant begins 6.62607015 in these units.",
    "The file is 1073741824 bytes long.",
    "Invoice 2024-000187 is overdue.",
    "The call was on 12.03.2021, not in April.",
    "Serial 4820-1177-9034-5561 is printed underneath.",
    "The marathon record stood at 2:01:39 for years.",
    "Unix timestamp 1700000000 fell on a Tuesday.",
    "See pages 1123-1147 of the same volume.",
    "The budget was 12.500.000 euros.",
    "Part AB12 3456 7890 fits both models.",
    "The lottery drew 04 11 23 35 42 49 on Saturday.",
    "It sits at 48.858370, 2.294481 on the map.",
    "Build 10.0.19045.3803 fixed the printer.",
    "The counter read 7340129856613208 when it stopped.",
]
