"""Entity resolution: match records that refer to the same entity under different ids or spellings."""
