"""Erasing users who ask for it from everything that is stored about chats."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chatterlens.functions import pseudonym
from chatterlens.operators import profiles


@dataclass
class ChatTables:
    """Typed messages, quarantined lines, and the profiles of channels and users made from the messages."""

    messages: DataFrame
    quarantine: DataFrame
    channels: DataFrame
    users: DataFrame


def erase_users(stored: ChatTables, requests: DataFrame) -> ChatTables:
    """The tables without the users whose pseudonyms ``requests`` lists (``user``).

    Gone are the users' messages, every quarantined line with one of their names
    between single spaces (colons aside), and their profiles.  Channels they wrote in
    are profiled anew from the messages that remain, and disappear with their last
    message; all other rows stay as they are.  Names inside other users' messages
    stay.  Null and unknown users in ``requests`` change nothing."""
    gone = requests.select("user").where("user is not null").distinct()
    messages = stored.messages.join(gone, "user", "left_anti").select(*stored.messages.columns)
    pieces = stored.quarantine.select("value", F.explode(F.split("value", " ")).alias("_piece"))
    named = pieces.select("value", pseudonym(F.translate("_piece", ":", "")).alias("user")).join(gone, "user", "left_semi")
    quarantine = stored.quarantine.join(named.select("value").distinct(), "value", "left_anti").select(*stored.quarantine.columns)
    touched = stored.messages.join(gone, "user", "left_semi").select("channel").distinct()
    anew = profiles.channel_stats(messages.join(touched, "channel", "left_semi"))
    channels = stored.channels.join(touched, "channel", "left_anti").select(*stored.channels.columns).unionByName(anew)
    return ChatTables(messages, quarantine, channels, stored.users.join(gone, "user", "left_anti").select(*stored.users.columns))


def write_tables(tables: ChatTables, out_dir: str) -> None:
    """Write each table to a folder of its name.  The old tables stay until their owner deletes them."""
    for name in ("messages", "quarantine", "channels", "users"):
        getattr(tables, name).write.mode("errorifexists").parquet(f"{out_dir}/{name}")
