import random

import pytest

#: Made-up texts with odd forms: missing, empty, blank, repeated words and every kind of separator.
ODD_TEXTS = [None, "", "   \n\t ", "one", "a a a a a a a a a a a a a a a a a a", "x\x0by\x0cz\r\nw  v", "é ß 漢字     end"]


@pytest.fixture(scope="session")
def copied_texts():
    """Made-up documents of which many share passages, lines or whole texts."""
    rng = random.Random(7)
    words = ["".join(rng.choices("abcdeé", k=rng.randint(1, 6))) for _ in range(400)]
    passages = [rng.choices(words, k=rng.randint(8, 60)) for _ in range(8)]
    texts = list(ODD_TEXTS)
    for _ in range(70):
        parts = []
        for _ in range(rng.randint(1, 4)):
            parts += rng.choice(passages) if rng.random() < 0.5 else rng.choices(words, k=rng.randint(1, 40))
        texts.append("".join(w + rng.choice(["  ", " ", " ", "\n"]) for w in parts))
    texts += [t.replace("a", "b", 1) for t in texts[20:30]] + texts[30:40] + texts[30:40]
    rng.shuffle(texts)
    return texts
