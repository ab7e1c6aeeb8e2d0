WITH {{routed}}
SELECT filename, pos, code, name, action, is_new FROM routed
