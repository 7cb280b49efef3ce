"""Readers: lake tables, the message topic, raw documents, Silver and Gold."""

from meteolake.sources.tables import read_table
from meteolake.sources.messages import read_message_stream, read_messages

__all__ = ["read_table", "read_message_stream", "read_messages"
           ]
