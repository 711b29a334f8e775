"""Expected results for the jobs that process legacy scripts."""

from collections import Counter
from functools import cache
from types import SimpleNamespace

from tests.expected import sql
from tests.expected.data import group_by, lower, suffix


def _get_script_bodies(data):
    return {
        (file.subdirectory, file.file_name): file.body for file in data.script_files
    }


@cache
def _get_copied_scripts(data):
    bodies, rows = _get_script_bodies(data), {}
    for row in sorted(data.mapping_sheet, key=lambda row: row.row_no):
        if (
            row.interface
            and row.subdirectory
            and row.file_name
            and (row.subdirectory, row.file_name) in bodies
        ):
            rows[row.interface, row.file_name] = row
    return rows


@cache
def all_scripts(data):
    bodies = _get_script_bodies(data)
    counters = Counter()
    scripts = []

    def increment_counter(*key):
        counters[key] += 1
        return counters[key]

    for (interface, name), row in sorted(_get_copied_scripts(data).items()):
        script_kind = "ddl" if "_ddl" in name else "ins" if "_ins" in name else None
        script = SimpleNamespace(
            interface=interface,
            name=name,
            kind=script_kind,
            no=increment_counter(interface, script_kind),
            statements=[],
        )
        scripts.append(script)
        for position, text in enumerate(
            sql.statements(bodies[row.subdirectory, name]) if script_kind else [], 1
        ):
            if (
                "audit_log" in text
                or ("CREATE" if script_kind == "ddl" else "INSERT") not in text
            ):
                statement_kind, table_no = "other", None
            elif script_kind == "ins":
                statement_kind = "insert"
                table_no = increment_counter(interface, "insert")
            elif _count(script, "raw_create"):
                statement_kind = "ods_create"
                table_no = increment_counter(interface, "ods_create")
            else:
                statement_kind, table_no = "raw_create", script.no
            script.statements.append(
                SimpleNamespace(
                    interface=interface,
                    script=script,
                    position=position,
                    kind=statement_kind,
                    no=table_no,
                    text=text,
                )
            )
    return scripts


def _count(script, kind):
    return sum(statement.kind == kind for statement in script.statements)


@cache
def numbered(data, kind):
    """Return the statements of the given kind, keyed by (interface, table number)."""
    statements = (
        statement for script in all_scripts(data) for statement in script.statements
    )
    return {
        (statement.interface, statement.no): statement
        for statement in statements
        if statement.kind == kind
    }


def organize_scripts(data):
    bodies = _get_script_bodies(data)
    for row in data.mapping_sheet:
        cells = (row.row_no, row.interface, row.subdirectory, row.file_name)
        if not all(cells[1:]):
            yield *cells, "incomplete", None, None
        elif cells[2:] not in bodies:
            yield *cells, "missing", None, None
        elif _get_copied_scripts(data)[row.interface, row.file_name] is not row:
            yield *cells, "replaced", None, None
        else:
            yield *cells, "copied", f"scripts/{row.interface}/{row.file_name}", len(
                (bodies[cells[2:]] or "").encode()
            )


def unmapped_scripts(data):
    def normalize_path(row):
        return lower(row.subdirectory.strip(" ")), lower(row.file_name.strip(" "))

    rows_with_path = [
        row
        for row in data.mapping_sheet
        if row.subdirectory is not None and row.file_name is not None
    ]
    rows_by_path = group_by(
        rows_with_path, lambda row: (row.subdirectory, row.file_name)
    )
    rows_by_normalized_path = group_by(rows_with_path, normalize_path)
    for file in data.script_files:
        interface_count = len(
            {
                row.interface
                for row in rows_by_path[file.subdirectory, file.file_name]
                if row.interface
            }
        )
        if interface_count == 0:
            yield (
                file.subdirectory,
                file.file_name,
                "unmapped",
                0,
                min(
                    (
                        row.row_no
                        for row in rows_by_normalized_path[normalize_path(file)]
                    ),
                    default=None,
                ),
            )
        elif interface_count > 1:
            yield file.subdirectory, file.file_name, "shared", interface_count, None


def script_statements(data):
    for script in all_scripts(data):
        for statement in script.statements:
            yield script.interface, script.name, statement.position, statement.kind, statement.no, statement.text


def script_counters(data):
    for interface, scripts in group_by(
        all_scripts(data), lambda script: script.interface
    ).items():
        script_counts = Counter(script.kind for script in scripts)
        raw_create_count, ods_create_count, insert_count = (
            sum(_count(script, kind) for script in scripts)
            for kind in ("raw_create", "ods_create", "insert")
        )
        yield (
            interface,
            script_counts["ddl"],
            script_counts["ins"],
            script_counts[None],
            raw_create_count,
            ods_create_count,
            insert_count,
            script_counts["ddl"] == script_counts["ins"]
            and ods_create_count == insert_count,
        )


def raw_fields(data):
    for key, create in numbered(data, "raw_create").items():
        for position, column in enumerate(sql.parse_declared_columns(create.text), 1):
            yield *key, position, column.name


def ods_fields(data):
    for (interface, table_no), create in numbered(data, "ods_create").items():
        for position, column in enumerate(sql.ods_columns(create.text), 1):
            yield interface, f"ods_{interface}{suffix(table_no)}", position, column.name, column.type


def encrypted_fields(data):
    for key, insert in numbered(data, "insert").items():
        for call_no, argument in enumerate(
            sql.extract_encrypt_arguments(insert.text), 1
        ):
            tokens = sql.words(argument)
            alias_indices = [
                index + 1
                for index, token in enumerate(tokens)
                if token[0].upper() == "AS"
            ]
            aliases = tokens[alias_indices[-1] :] if alias_indices else []
            identifiers = [
                token
                for token in tokens
                if not token[0][0].isdigit()
                and not argument.startswith("(", token.end())
            ]
            yield *key, call_no, next(
                (token[0] for token in aliases + identifiers), None
            )


def ddl_wrong(data):
    for script in all_scripts(data):
        creates = [
            statement.text
            for statement in script.statements
            if statement.kind != "other"
        ]
        if script.kind == "ddl" and (not creates or "_source" not in creates[0]):
            yield script.interface, script.name, f"NO EXTERNAL TABLE en ddl {script.no}"
        elif script.kind == "ddl" and len(creates) == 1:
            yield script.interface, script.name, f"NO ODS TABLE en ddl {script.no}"


def stored_wrong(data):
    for key, create in numbered(data, "ods_create").items():
        if "stored" not in lower(create.text):
            yield *key, create.script.name, "NO STORED AS"


def insert_wrong(data):
    for key, insert in numbered(data, "insert").items():
        if "where " not in lower(insert.text) and "from " not in lower(insert.text):
            yield *key, insert.script.name, "insert_KO"


def convert_raw_creates(data):
    partition_columns = ["dat_exec_year", "dat_exec_month", "dat_exec_day"]
    for (interface, table_no), create in numbered(data, "raw_create").items():
        column_names = [
            column.name for column in sql.parse_declared_columns(create.text)
        ]
        format_options = sql.field_delimiter(create.text), sql.header_lines(create.text)
        yield interface, table_no, f"et_{interface}{suffix(table_no)}", f"DM/{interface}/", column_names, partition_columns, *format_options


def convert_ods_creates(data):
    partition_columns = ["snapshot", "exec_date", "country"]
    for (interface, table_no), create in numbered(data, "ods_create").items():
        columns = [
            lower(f"{column.name} {column.type}")
            for column in sql.ods_columns(create.text)
        ]
        period_dropped = len(columns) < len(sql.parse_declared_columns(create.text))
        name_and_location = f"ods_{interface}{suffix(table_no)}", f"ODS/{interface}/"
        yield (
            interface,
            table_no,
            *name_and_location,
            [*columns, "insert_date varchar(12)"],
            period_dropped,
            partition_columns,
            sql.storage_format(create.text),
        )


def convert_inserts(data):
    for (interface, table_no), insert in numbered(data, "insert").items():
        select_exprs = [
            (
                "'${Vinsert_DATE}'"
                if lower(expr) == "`date`"
                else sql.normalize_whitespace(sql.without_encrypt(expr))
            )
            for expr in sql.items_after_period(insert.text)
        ]
        write_mode = (
            "overwrite"
            if sql.find_keywords(sql.mask_quoted(insert.text), "OVERWRITE")
            else "append"
        )
        tables = (
            f"ods_{interface}{suffix(table_no)}",
            f"et_{interface}{suffix(insert.script.no)}",
        )
        yield interface, table_no, *tables, write_mode, select_exprs, [
            sql.normalize_whitespace(predicate)
            for predicate in sql.conditions(insert.text)
        ]


def convert_scripts(data):
    for script in all_scripts(data):
        interface = script.interface
        file_suffix = f"{suffix(script.no)}.sql"
        if script.kind == "ins":
            yield interface, f"insert_{interface}{file_suffix}", script.name, _count(
                script, "insert"
            )
        if _count(script, "raw_create"):
            for file_prefix in (
                f"create_external_{interface}",
                "alter_table",
                f"msck_external_{interface}",
            ):
                yield interface, file_prefix + file_suffix, script.name, 1
            yield interface, f"create_ods_{interface}{file_suffix}", script.name, _count(
                script, "ods_create"
            )
    for (interface, table_no), create in numbered(data, "ods_create").items():
        yield interface, f"msck_ods_{interface}{suffix(table_no)}.sql", create.script.name, 1


def insert_column_check(data):
    def get_output_name(expr):
        expr = expr.replace("`", "")
        tokens = sql.words(expr)
        if not tokens or tokens[-1].end() < len(expr):
            return None
        separator = (
            expr[tokens[-2].end() : tokens[-1].start()] if len(tokens) > 1 else None
        )
        has_alias = (
            separator
            and tokens[-2][0].upper() == "AS"
            and not separator.strip(sql.WHITESPACE)
        )
        return tokens[-1][0].lower() if has_alias or tokens[-1].start() == 0 else None

    creates = numbered(data, "ods_create")
    inserts = numbered(data, "insert")
    for key in creates.keys() | inserts.keys():
        columns = sql.ods_columns(creates[key].text) if key in creates else None
        select_exprs = sql.column_items(inserts[key].text) if key in inserts else None
        if columns is None:
            yield *key, None, len(select_exprs), "no_create", None
        elif select_exprs is None:
            yield *key, len(columns), None, "no_insert", None
        elif len(columns) != len(select_exprs):
            yield *key, len(columns), len(select_exprs), "count_differs", None
        else:
            mismatched_positions = [
                position
                for position, (column, expr) in enumerate(zip(columns, select_exprs), 1)
                if get_output_name(expr) not in (None, lower(column.name))
            ]
            yield *key, len(columns), len(select_exprs), (
                "order_differs" if mismatched_positions else "ok"
            ), min(mismatched_positions, default=None)


def column_lineage(data):
    for key, insert in numbered(data, "insert").items():
        ods_create, raw_create = (
            numbered(data, "ods_create").get(key),
            numbered(data, "raw_create").get((key[0], insert.script.no)),
        )
        source_fields = (
            {
                lower(column.name)
                for column in sql.parse_declared_columns(raw_create.text)
            }
            if raw_create
            else set()
        )
        column_mappings = (
            zip(sql.ods_columns(ods_create.text), sql.column_items(insert.text))
            if ods_create
            else ()
        )
        for position, (column, expr) in enumerate(column_mappings, 1):
            tokens = sql.words(expr)
            referenced_names = {
                token[0].lower()
                for prev_token, token in zip([None, *tokens], tokens)
                if not expr.startswith("(", token.end())
                and not (prev_token and prev_token[0].upper() == "AS")
            }
            yield *key, position, column.name, sorted(
                referenced_names & source_fields
            ), bool(sql.extract_encrypt_arguments(expr))


def lossy_inserts(data):
    for key, insert in numbered(data, "insert").items():
        masked_sql = sql.mask_quoted(insert.text)
        sources = sql.sources(insert.text)
        unsupported_clauses = (
            len(sql.find_keywords(masked_sql, "JOIN")),
            bool(sql.find_phrase_end(insert.text, "GROUP", "BY")),
            bool(sql.find_keywords(masked_sql, "UNION")),
        )
        if any(unsupported_clauses) or len(sources) > 1:
            yield *key, insert.script.name, *unsupported_clauses, sources


def unloaded_raw_fields(data):
    inserts_by_raw_table = group_by(
        numbered(data, "insert").values(),
        lambda insert: (insert.interface, insert.script.no),
    )
    for key, create in numbered(data, "raw_create").items():
        select_exprs = [
            expr
            for insert in inserts_by_raw_table[key]
            for expr in sql.select_items(insert.text)
        ]
        if any(
            expr == "*" or sql.mask_quoted(expr).endswith(".*") for expr in select_exprs
        ):
            continue
        referenced_names = {
            token[0].lower() for expr in select_exprs for token in sql.words(expr)
        } | {"periodid", "date"}
        for position, column in enumerate(sql.parse_declared_columns(create.text), 1):
            if lower(column.name) not in referenced_names:
                yield *key, position, column.name, (
                    "not_selected" if inserts_by_raw_table[key] else "no_insert"
                )


def field_type_conflicts(data):
    for name, rows in group_by(ods_fields(data), lambda row: lower(row[3])).items():
        declarations_by_type = group_by(rows, lambda row: lower(row[4]))
        most_common_type = min(
            (-len(declarations), data_type)
            for data_type, declarations in declarations_by_type.items()
        )[1]
        for data_type, declarations in (
            declarations_by_type.items() if len(declarations_by_type) > 1 else ()
        ):
            interfaces = {row[0] for row in declarations}
            yield name, data_type, len(declarations), len(interfaces), min(
                interfaces
            ), data_type == most_common_type


def field_examples(data):
    encrypted_field_keys = {
        (insert.interface, token[0].lower())
        for insert in numbered(data, "insert").values()
        for argument in sql.extract_encrypt_arguments(insert.text)
        for token in sql.words(argument)
    }
    return [
        (*field_key, field_key in encrypted_field_keys)
        for field_key in {(row[0], lower(row[3])) for row in raw_fields(data)}
    ]


def encryption_gaps(data):
    for name, examples in group_by(
        field_examples(data), lambda example: example[1]
    ).items():
        encrypted_count = sum(is_encrypted for _, _, is_encrypted in examples)
        for interface, _, is_encrypted in examples:
            if not is_encrypted and encrypted_count > len(examples) / 2:
                yield interface, name, len(examples), encrypted_count


def predict_encrypted_fields(data):
    return [
        example for example in field_examples(data) if example[0].endswith(("0", "5"))
    ]


@cache
def _get_table_dependencies(data):
    return [
        (insert.interface, sql.target(insert.text), sql.sources(insert.text))
        for insert in numbered(data, "insert").values()
    ]


def table_lineage(data):
    edges = [
        (source, target, interface)
        for interface, target, sources in _get_table_dependencies(data)
        for source in sources
        if target
    ]
    for table_pair, rows in group_by(edges, lambda edge: edge[:2]).items():
        yield *table_pair, len(rows), min(row[2] for row in rows)


def hops(edges):
    edges_by_source = group_by(edges, lambda edge: edge[0])
    for start in list(edges_by_source):
        visited, frontier, distance = {start}, {start}, 0
        while frontier:
            frontier = {
                edge[1] for node in frontier for edge in edges_by_source[node]
            } - visited
            visited, distance = visited | frontier, distance + 1
            yield from ((start, node, distance) for node in frontier)


def depths(sources_by_node):
    levels = {}
    while ready_nodes := [
        node
        for node, sources in sources_by_node.items()
        if node not in levels and sources <= levels.keys()
    ]:
        levels |= {
            node: max(
                (levels[source] + 1 for source in sources_by_node[node]), default=0
            )
            for node in ready_nodes
        }
    return levels


def components(nodes, edges):
    component_by_node = {node: {node} for node in nodes}
    for src, dst in edges:
        merged = component_by_node[src] | component_by_node[dst]
        component_by_node |= dict.fromkeys(merged, merged)
    return component_by_node


def downstream_impact(data):
    return hops(table_lineage(data))


def table_load_order(data):
    sources_by_table = {}
    for _, target, sources in _get_table_dependencies(data):
        for table in [target, *sources] if target else ():
            sources_by_table.setdefault(table, set()).update(
                set(sources) - {target} if table == target else ()
            )
    levels = depths(sources_by_table)
    return [
        (table, len(sources), levels.get(table), table not in levels)
        for table, sources in sources_by_table.items()
    ]


def migration_groups(data):
    writers_by_table = group_by(
        (dependency for dependency in _get_table_dependencies(data) if dependency[1]),
        lambda dependency: dependency[1],
    )
    edges = [
        (interface, writer[0])
        for interface, target, sources in _get_table_dependencies(data)
        for table in (target, *sources)
        for writer in writers_by_table[table]
    ]
    groups = components({script.interface for script in all_scripts(data)}, edges)
    return [(interface, min(group), len(group)) for interface, group in groups.items()]
