"""Helpers for reading and formatting the tags, node lists and members of OSM elements."""

from footreach.functions.sql import literal


def coalesce_tags(*keys: str) -> str:
    """Return the first non-null tag value among the given keys."""
    values = ", ".join(f"tags[{literal(key)}]" for key in keys)
    return f"coalesce({values or 'string(NULL)'})"


def format_tags(tags: str = "tags") -> str:
    """Format tags as ``key=value|key=value``, sorted by key and skipping nulls; '' if empty."""
    entries = f"sort_array(map_entries({tags}))"
    return f"coalesce(array_join(transform({entries}, e -> e.key || '=' || e.value), '|'), '')"


def format_node_list(node_ids: str = "node_ids") -> str:
    """Format a way's node ids as a comma-separated string, skipping nulls."""
    return f"coalesce(array_join(CAST({node_ids} AS ARRAY<STRING>), ','), '')"


def format_member_list(members: str = "members") -> str:
    """Format a relation's members as comma-separated ``type:id:role`` entries."""
    formatted = f"transform({members}, m -> concat_ws(':', m.type, m.ref, m.role))"
    return f"coalesce(array_join({formatted}, ','), '')"
