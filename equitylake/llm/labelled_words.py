"""A small labelled table for the personal data finder. Every address, number and credential is made up.

In ``LINES`` a word to label is followed by a tilde and the first letter of its label:
e-mail, ip, card, phone or secret.
"""

from __future__ import annotations

LINES = """
token = "9f8e7d6c5b4a39281706f5e4d3c2b1a0f9e8d7c6"~s
the config had token = "1a2b3c4d5e6f708192a3b4c5d6e7f8091a2b3c4d"~s and nothing else
api_key = "c0ffee11d00d22beef33cafe44face55b00c66ad"~s in the log.
set secret = 77aa88bb99cc00dd11ee22ff33445566~s before you start
use key = "sk-4fT9xQ2mZ7pL1vB8nR3k"~s for the test
password: hunter42xy~s
password = "Tr0ub4dor9x"~s was changed
the passwd is s3cr3tW0rd7~s please
access_key = AKX4J7Q2M9Z1T5R8W3P6~s
bearer 5d41402abc4b2a76b9719d911017c592aa3f~s
login with password: Qw7rty9Zx1~s and go on
secret_key = "wJa7rXUtn4FEMIK7MDENGbPxRfi3CYEX9"~s
lost in text token = "0b1c2d3e4f5061728394a5b6c7d8e9f0a1b2c3d4"%%%~s and more
token = "7c6b5a4938271605f4e3d2c1b0a9f8e7d6c5b4a3"###~s the noise goes on
write to jane.doe@example.com~e for help
contact: 17@mail.example.org,~e or call
the host 10.20.30.40~i went down
from 192.0.2.17~i to 198.51.100.4~i in a second
pay with 4111111111111111~c today
card 5500005555555559~c was refused
call +1~p (212)~p 555-0143~p now
phone +49~p 30~p 5550199~p in the office
call +1~p (646)~p 555-0122~p 203.0.113.9~i and wait
her number +1~p (305)~p 555-0170~p 198.51.100.23~i was in the log
call (212)~p 555-0143~p after nine
phone: 212-555-0188~p or write
his phone is 030~p 5550123~p in Berlin
ring 415-555-0110~p or 415-555-0111~p at night
fax (030)~p 555-0190,~p ask for Ann
my phone is 718-555-0164~p at home
tel. 0171~p 5550142~p from nine to five
her mobile 0151-5550137~p is off
call 312.555.0119~p or wait
card 371449635398431~c was charged
the server fe80::1c2d:3e4f:17~i is slow
cards 4012888888881881~c 5105105105105100~c were used
card 4111~c 1111~c 1111~c 1111~c is valid
the host 2001:db8::17~i is down
from 2001:db8:0:1:a1b2:c3d4:e5f6:17~i came nothing
reach me at max.muster@example.net~e or there
the years 1990-1995 and 2001-2010 were good
pages 100-200 and 1,200 of 3,400 (12) were lost
on 2023-11-05 12:30:45 the run 555-17 ended
isbn 978-0-306-40615-7 costs (20) euros
there were 1200 3400 5600 and 7800 in the table
the token of their esteem was a small gift.
a key is a key and a secret is no secret
the password is never written here
she kept the secret of the old house, and the key to it.
this is the key: work hard and rest well
order 20240117 has 3 items at 19.99 each
on 2024-01-17 at 10:45 we met in room 12b
version 3.11.4 came out, then v2.0.0-rc1
THE!! END!! OF!! THIS!! TEXT!! IS!! NEAR!!
of%%% the&&& and*** with$$$ from### that%%% this&&&
name | value | total | share | rank
see https://www.example.com/en/index.html?page=2 for more
the isbn is 9780306406157 and the page is 17
A1 and B2 are rooms; the A380 is a plane, the 747 too
Sehr geehrte Damen und Herren, über die Straße gehen wir nicht.
la clé de la maison était sous le tapis, près de la porte
el año que viene será mejor, dijo la señora
x = 5 and y = 12 so the sum is 17
total = 1200 and count = 33
color: #ff8800; width: 100px; id = main-menu
commit the change, then run test_case_12 again
ticket AB-1234 is closed, see build 20240117.3
flight LH400 leaves at 11am from gate B42
"""

NAMES = {"e": "email", "i": "ip", "c": "card", "p": "phone", "s": "secret"}


def labelled_lines() -> list[tuple[str, str]]:
    """Lines and their labels, one per word."""
    out = []
    for line in LINES.strip().splitlines():
        pairs = [word.rpartition("~") if word[-2:-1] == "~" else (word, "", "") for word in line.split()]
        out.append((" ".join(word for word, _, _ in pairs), " ".join(NAMES.get(label, "other") for _, _, label in pairs)))
    return out
