"""Small made-up documents with the odd cases that corpora have."""

import random

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def odd_documents(seed: int = 1, n: int = 120) -> list[tuple]:
    """Prose from few words, copies, repeated runs, and nulls, blanks and repeated rows; all invented."""
    r = random.Random(seed)
    words = ["the", "Of", "and", "élan", "naïve,", "ox", "Kin.", "7", "x9", "中文", "it's", "a-b", "|", "##", "sun", "moon"] + [f"w{i}" for i in range(60)]
    out = []
    for i in range(n):
        text = "".join(r.choice(words) + r.choice([" ", " ", " ", "\n", "  ", "\t"]) for _ in range(r.choice([0, 1, 3, 7, 8, 25, 60, 200])))
        if i % 7 == 0 and out:
            text = (out[-1][1] or "") + " tail"
        if i % 11 == 0:
            text = text + "again and again we say it so " * 5
        out.append((i, text, r.choice(["en", None]), r.choice(["a", "a", "a", "b", "c", "é", "", None]), len(text)))
    out += [(n, None, None, None, None), (n + 1, "", "en", "a", 0), (n + 2, " \n\t ", "en", "b", 4), (n + 3, " nbsp wide 🙂", "en", "b", 12)]
    return out
