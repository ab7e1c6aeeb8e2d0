WITH {{msg_iso}}
SELECT path, date, iso FROM msg_iso
