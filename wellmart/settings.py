"""Loader for the YAML files that declare contracts and checks."""

from __future__ import annotations

from pathlib import Path
from typing import Any


def read_yaml(path: str) -> dict[str, Any]:
    """Load a local YAML file as a dict. Requires the optional PyYAML package."""
    try:
        import yaml
    except ImportError as error:
        raise ImportError(f"Install wellmart[yaml] to read {path}") from error
    return yaml.safe_load(Path(path).read_text(encoding="utf-8")) or {}
