"""Update messages: decoding, quarantine, publishing and the streaming jobs."""
