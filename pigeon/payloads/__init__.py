"""Record payloads: protobuf messages on the wire and CSV envelopes."""
