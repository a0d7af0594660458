import hashlib
import os
from collections import Counter

from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from ledger_audit.llm import token_alignment

FOLDER = os.environ["TOKENIZER_DIR"]
TEXTS = [None, "", " ", "the cat sat on the mat", "the cat, the cat and the other cats", "naïve 漢字 😀😀 ▁x", "a  b\n\nc\t",
         "<|endoftext|> and </s>", "ﬁne ½ é", "unbelievable tokenization " * 300, "the cat sat on the mat", "\x00\x01z", "Ġx",
         " \n  x \n\n y\t z  ", "a\u00a0 b \u00a0c \x1c d\x85 e", "it's 12 34,5 -- 't  's", "x" * 5000 + " y " * 50]


def ends(tokens):
    total, out = 0, []
    for token in tokens:
        total += len(token)
        out.append(total)
    return out


def brute_force(texts):
    a = Tokenizer.from_file(os.path.join(FOLDER, token_alignment.BYTE_FILE))
    a.encode_special_tokens = True
    b = SentencePieceProcessor(model_file=os.path.join(FOLDER, token_alignment.PIECE_FILE))
    letters, rows, links = token_alignment._byte_letters(), [], []
    for text in texts:
        ids_a, ids_b = a.encode(" " + (text or ""), add_special_tokens=False).ids, b.encode(text or "")
        bytes_a = [bytes(letters[c] for c in a.id_to_token(i)) if i != 50256 else b"<|endoftext|>" for i in ids_a]
        pieces = [b.id_to_piece(i) for i in ids_b]
        bytes_b = [bytes([int(p[3:5], 16)]) if b.is_byte(i) else p.replace("▁", " ").encode() for i, p in zip(ids_b, pieces)]
        if not text or b"".join(bytes_a) != (" " + text).encode() or b"".join(bytes_b) != (" " + text).encode():
            rows.append((0, 0, 0, ""))
            links.append([])
            continue
        ends_a, ends_b = ends(bytes_a), ends(bytes_b)
        cuts, groups, last = sorted({*ends_a} & {*ends_b}), [], 0
        for cut in cuts:
            one = ",".join(str(i) for i, e in zip(ids_a, ends_a) if last < e <= cut)
            two = ",".join(str(i) for i, e in zip(ids_b, ends_b) if last < e <= cut)
            groups.append(f"{one}|{two}")
            last = cut
        rows.append((len(ids_a), len(ids_b), len(cuts), hashlib.sha256(";".join(groups).encode()).hexdigest()))
        links.append([(i, j) for i, e in zip(ids_a, ends_a) for j, f in zip(ids_b, ends_b) if e == f])
    count, best = Counter(pair for some in links for pair in some), Counter()
    for (_, j), n in count.items():
        best[j] = max(best[j], n)
    return [(n_a, n_b, groups, len(some), sum(count[p] == best[p[1]] for p in some), sum(count[p] for p in some), digest)
            for (n_a, n_b, groups, digest), some in zip(rows, links)]


def test_alignment_equals_a_brute_force_search(spark, tmp_path):
    rows = spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string")
    rows.repartition(3).write.parquet(str(tmp_path / "documents.parquet"))
    got = sorted(token_alignment.document_alignment_job(spark, str(tmp_path), FOLDER).collect())
    assert [tuple(r)[1:] for r in got] == brute_force(TEXTS)


def test_no_documents(spark, tmp_path):
    spark.createDataFrame([], "doc_id long, text string").write.parquet(str(tmp_path / "documents.parquet"))
    assert token_alignment.document_alignment_job(spark, str(tmp_path), FOLDER).count() == 0


def test_new_words_are_encoded_end_to_end():
    with open(os.path.join(FOLDER, token_alignment.BYTE_FILE), encoding="utf-8") as one, \
            open(os.path.join(FOLDER, token_alignment.PIECE_FILE), "rb") as two:
        aligner = token_alignment.Aligner(one.read(), two.read())
    plain, encoded = aligner.a, []

    class Counting:
        def encode_batch_fast(self, texts, **options):
            encoded.extend(texts)
            return plain.encode_batch_fast(texts, **options)

    aligner.a = Counting()
    texts = [" " + (text or "") for text in TEXTS] + [" " + "".join(f"w{i}{gap}x{i}." for i in range(500)) for gap in (" ", "\n", " \n", "\n\n  ", "\t")]
    for _ in range(2):
        assert [ids.tolist() for ids in aligner.byte_ids(texts)] == [e.ids for e in plain.encode_batch(texts, add_special_tokens=False)]
    assert len(encoded) < 20
