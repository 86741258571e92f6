"""Interfaces, call handling and built-in clients for chat and image models."""

from touchloom.models.interface import (
    CallPolicy,
    ChatModel,
    ChatRequest,
    Fetcher,
    FetchRequest,
    ImageModel,
    ImageRequest,
    ModelError,
)

__all__ = [
    "CallPolicy",
    "ChatModel",
    "ChatRequest",
    "FetchRequest",
    "Fetcher",
    "ImageModel",
    "ImageRequest",
    "ModelError",
]
