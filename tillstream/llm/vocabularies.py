"""Readers for the vocabulary files of public tokenizers. Only the driver needs the files."""

import base64

from sentencepiece import SentencePieceProcessor

WORD_START = "▁"


def read_sentence_pieces(path: str) -> list[str]:
    """Return the text pieces of a SentencePiece model, where ``WORD_START`` represents a space."""
    model = SentencePieceProcessor(model_file=path)
    special_token_checks = (
        model.is_control,
        model.is_unknown,
        model.is_byte,
        model.is_unused,
    )
    return [
        model.id_to_piece(piece_id)
        for piece_id in range(model.get_piece_size())
        if not any(is_special(piece_id) for is_special in special_token_checks)
    ]


def read_ranks(path: str) -> dict[bytes, int]:
    """Read a ``.tiktoken`` file, where each line holds a Base64 token and its rank (token ID)."""
    with open(path, "rb") as lines:
        return {
            base64.b64decode(token): int(rank)
            for token, rank in map(bytes.split, lines)
        }
