"""Spark jobs and operators for keyed event logs and the tables derived from them."""

from emberlog.session import build_session
from emberlog.workspace import Workspace

__all__ = ["Workspace", "build_session"]
