WITH {{routed}}
SELECT code, name, action FROM pol
