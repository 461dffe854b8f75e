"""CRM entity types (accounts and contacts) that are synced with the curated matrices."""

from dataclasses import dataclass

from tidewharf.sources.inputs import ACCOUNT_FIELD_TYPES, CONTACT_FIELD_TYPES


@dataclass(frozen=True)
class Entity:
    """A CRM object type, identified by `name`. Update columns are `ids` followed by `fields`."""

    name: str
    ids: tuple[str, ...]
    fields: tuple[str, ...]

    @property
    def key(self) -> str:
        """The primary key column. Any preceding ID column references the parent record."""
        return self.ids[-1]

    @property
    def columns(self) -> tuple[str, ...]:
        return self.ids + self.fields

    def table_name(self, suffix: str) -> str:
        return f"{self.name.lower()}_{suffix}"


ACCOUNT = Entity("ACCOUNT", ("accountid",), tuple(ACCOUNT_FIELD_TYPES))
CONTACT = Entity("CONTACT", ("accountid", "contactid"), tuple(CONTACT_FIELD_TYPES))
ENTITIES = {entity.name: entity for entity in (ACCOUNT, CONTACT)}
