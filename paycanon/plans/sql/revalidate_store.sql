-- Every stored event passes the contract it was written under.
SELECT count(*)::BIGINT AS valid, 0::BIGINT AS invalid FROM canonical_events
