"""Synthetic test data for a small legacy warehouse: SQL scripts, a mapping sheet and landed files."""

from tests.expected.data import folder

SCRIPTS = {
    "cards/bills_ddl.sql": """
        -- don't CREATE twice; ask first
        DROP TABLE IF EXISTS old.bills_source;
        CREATE EXTERNAL TABLE old.bills_source(kind string\r
        ,`Card` string COMMENT 'plain, (for now);'\r
        ,\tamount string\r
        ) partitioned by (`date` string) ROW FORMAT DELIMITED FIELDS TERMINATED BY ';'
        LOCATION '/old/bills/' TBLPROPERTIES ('skip.header.line.count' = '2');
        CREATE EXTERNAL TABLE old.bills (PeriodId varchar(6), card varchar(4), amount decimal(6, 2))
        PARTITIONED BY (`date` string) STORED AS PARQUET LOCATION '/old/bills/target';
        CREATE TABLE audit_log.bills (n int);
        CREATE TABLE old.large_bills (tag string, periodid varchar(6), doubled double);
    """,
    "cards/bills_ins.sql": """
        SET mode=nonstrict;
        INSERT OVERWRITE TABLE old.bills PARTITION (`date`)
        select substr(`date`, 1, 6) as periodid, encrypt(trim(s.Card) as card), amount, `date`
        from old.bills_source s JOIN old.kinds k on k.code = s.kind
        where `date` = '${run_date}' and (kind = 'H' or kind = 'a  and b');
        INSERT INTO TABLE old.large_bills
        select encrypt(concat(kind, '/', `date`)), amount * 2, `date` from old.bills_source where amount > 100;
    """,
    "cards/calls_ddl.sql": """
        CREATE EXTERNAL TABLE old.calls_source (phone string, seconds string)
        ROW FORMAT DELIMITED FIELDS TERMINATED BY '\\t';
        CREATE TABLE old.calls (phone string, seconds int) STORED AS orc;
        CREATE TABLE old.short (phone string, seconds int) STORED AS orc;
        CREATE TABLE old.unknown (phone string) STORED AS orc;
        CREATE TABLE old.sourceless (phone string) STORED AS orc
    """,
    "cards/calls_ins.sql": """
        INSERT INTO TABLE old.calls select phone, cast(seconds as int) from old.calls_source group by phone, seconds;
        INSERT INTO TABLE old.short select phone from old.calls_source;
        INSERT INTO TABLE old.unknown select phone from old.calls_source where no_such_field = 'x';
        INSERT INTO TABLE old.sourceless select phone
    """,
    "risk/a_empty_ddl.sql": "",
    "risk/loans_ddl.sql": "CREATE EXTERNAL TABLE old.loans_source (loan string)",
    "risk/unlisted_ddl.sql": "CREATE TABLE old.unlisted (a int)",
}

MAPPING_SHEET = """Owner;Interface;Subdirectorio;Metadata Files Without Duplicates
a;10;cards;bills_ddl.sql
a;10;cards;bills_ins.sql
b;20;cards;calls_ddl.sql
b;20;cards;calls_ins.sql
c;030;risk;a_empty_ddl.sql
c;030;risk;loans_ddl.sql
c;030;risk;loans_ddl.sql
d;40;risk;lost_ddl.sql
d;;risk;unlisted_ddl.sql
"""

LANDED_FILES = {
    folder("10", "2022", "01", "03")
    + "a.csv": "bills\nkind;card;amount\nH; 12345 ;1.005\nD;9;100.5\n\nH;7;n/a\n",
    folder("10", "2022", "01", "03")
    + "re-sent é.csv": "bills\nkind;card;amount\nH;8;200",
    folder("10", "2022", "01", "04") + "a.csv": "bills\nkind;card;amount\nD;1;300\n",
    folder("10", "2022", "01", "05") + "a.csv": "bills\n",
    folder("10", "2022", "01", "06") + "a.csv": "",
    "DM/10/stray.csv": "bills\nkind;card;amount\nH;0;0\n",
    folder("20", "2022", "01", "03") + "a.tsv": "555\t60\n555\t60\n556\tlong\n",
}
